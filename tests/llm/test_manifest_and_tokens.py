"""Merkle manifests, token counts and token alignment against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from costlens.llm.merkle_manifest import manifest, record_digest
from costlens.llm.token_alignment import align_tokens, byte_level_encoder, encode_tokens, pair_counts, piece_encoder
from costlens.llm.token_counts import MergeRanks, token_count
from costlens.llm.workspace import new_folder, written

ODD_TEXTS = [None, "", " ", "  \n\t", "one", "one", "a ▁ b▁", "</s><|endoftext|> <s>", "ñ \U0001f600\x00 x\r\n", "日本語のテキスト" * 40,
             "xyz" * 900, "=-" * 700, "The quick brown fox, naïve façade.\n\n\tcode  = 1;"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _texts():
    pick = random.Random(4)
    unbroken = ["".join(pick.choice("abcdefghijklm") for _ in range(3000)), "".join(pick.choice("ACGT") for _ in range(1500))]
    return ODD_TEXTS + unbroken + ["".join(pick.choice("  aeinrstgo") for _ in range(200)) for _ in range(60)]


def _hash(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([_hash(levels[-1][k:k + 16]) for k in range(0, len(levels[-1]), 16)])
    return levels


def _path(levels, k):
    for level in levels[:-1]:
        yield k % 16, level[k // 16 * 16:k // 16 * 16 + 16]
        k //= 16


@pytest.mark.parametrize("height", [1, 3])
def test_manifest_equals_trees_built_at_once(spark, height):
    # Blocks of 16 records need two rounds of swaps for 700 records; blocks of 4,096 need none.
    sizes = {None: 17, "": 1, "b": 700, "é": 16, "z": 2, **{f"k{i}": 3 for i in range(14)}}
    rows = [(key, i if i else None, _hash([str(key), str(i)])) for key, n in sizes.items() for i in range(n)]
    records = spark.createDataFrame(rows + [("z", 1, _hash(["z", "1"]))], "key string, id long, leaf string")
    seen = F.when(F.col("id") % 7 == 3, F.reverse("leaf")).otherwise(F.col("leaf"))
    got = manifest(records.withColumn("seen", seen), block_height=height).collect()
    keys = sorted(sizes, key=lambda k: (k is not None, (k or "").encode()))
    trees = {k: _tree([_hash([str(k), str(i)]) for i in range(sizes[k])] + [_hash(["z", "1"])] * (k == "z")) for k in keys}
    top = _tree([trees[k][-1][0] for k in keys])
    assert len(got) == len(rows) + 1
    for r in got:
        i, root = r.id or 0, top[-1][0]
        path = [*_path(trees[r.key], i), *_path(top, keys.index(r.key))]
        folded = r.leaf[::-1] if i % 7 == 3 else r.leaf
        for place, digests in path:
            folded = _hash([*digests[:place], folded, *digests[place + 1:]])
        assert (r.leaf, r.subroot, r.root) == (trees[r.key][0][i], trees[r.key][-1][0], root)
        if r.key != "z":  # Its two equal records may swap places.
            assert r.proof_sha256 == _hash([d for place, digests in path for k, d in enumerate(digests) if k != place])
            assert r.folded_root == folded and r.verified == (i % 7 != 3)


def test_manifest_of_one_record_and_of_none(spark):
    one = spark.createDataFrame([(None, None, "ab", "ab")], "key string, id long, leaf string, seen string")
    assert [tuple(r) for r in manifest(one).collect()] == [(None, None, "ab", "ab", "ab", _hash([]), "ab", True)]
    assert manifest(one.limit(0)).count() == 0


def test_record_digest_tells_null_from_empty(spark):
    row = spark.createDataFrame([(7, None, "é")], "a long, b string, c string").select(record_digest("abc").alias("d")).first()
    assert row.d == _hash(["1:7", "-", "2:é"])


def test_token_counts_equal_the_library(spark, tokenizers):
    texts, library = _texts(), SentencePieceProcessor(model_file=tokenizers[1])
    docs = spark.createDataFrame(list(enumerate(texts)), "count long, text string")
    got = dict(docs.select("count", token_count("text", MergeRanks.load(tokenizers[1]))).collect())
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}
    assert docs.limit(0).select(token_count("text", MergeRanks.load(tokenizers[1]))).count() == 0


def _overlaps(a, b, a_bytes, b_bytes):
    """Pairs of tokens that share a byte, by comparing every byte's two tokens."""
    owners = [[k for k, i in enumerate(ids) for _ in sizes[i]] for ids, sizes in ((a, a_bytes), (b, b_bytes))]
    return [(a[i], b[j]) for i, j in sorted(set(zip(*owners)))]


@pytest.mark.parametrize("held_pairs", [1 << 20, 40])
def test_alignment_equals_brute_force(spark, tokenizers, held_pairs):
    first, second = byte_level_encoder(tokenizers[0]), piece_encoder(tokenizers[1])
    bytewise, pieces = Tokenizer.from_file(tokenizers[0]), SentencePieceProcessor(model_file=tokenizers[1])
    bytewise.encode_special_tokens = True
    texts, want = _texts(), {}
    for i, text in enumerate(texts):
        a, b = bytewise.encode(f" {text}", add_special_tokens=False).ids if text else [], pieces.encode(text or "")
        if "▁" in (text or ""):  # The piece tokenizer gives a space back for it.
            a = b = []
        want[i] = (a, b, _overlaps(a, b, first.tokens, second.tokens))
    counts, best = Counter(link for _, _, links in want.values() for link in links), Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "row long, text string, document string")
    folder = new_folder(spark, "test")
    encoded = written(encode_tokens(docs, first, second), folder, "encoded")
    pairs = written(pair_counts(encoded, first, second), folder, "pairs")
    got = align_tokens(encoded, pairs, first, second, key="row", held_pairs=held_pairs).collect()
    assert len(got) == len(texts) and {r.document for r in got} == {"x"}
    for r in got:
        a, b, links = want[r.row]
        groups = [[[int(i) for i in ids.split(",")] for ids in group.split("|")] for group in r.groups.split(";") if group]
        assert tuple([i for group in groups for i in group[k]] for k in (0, 1)) == (a, b)
        assert all(b"".join(first.tokens[i] for i in g[0]) == b"".join(second.tokens[i] for i in g[1]) for g in groups)
        assert r.n_groups == len(groups) and (r.n_a, r.n_b, r.n_links, len(groups)) == (len(a), len(b), len(links), len(a) + len(b) - len(links))
        assert (r.n_best, r.count_sum) == (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
    none = encode_tokens(docs.limit(0), first, second)
    assert align_tokens(none, pair_counts(none, first, second), first, second, key="row").count() == 0
    with pytest.raises(ValueError):
        align_tokens(encoded.withColumn("n_a", F.lit(1)), pairs, first, second, key="row")
