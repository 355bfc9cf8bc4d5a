"""Token alignment on small made-up rows, against a plain count over every pair."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tracefidelity.llm import alignment
from tracefidelity.llm.alignment import align_tokens, merge_runs, printable_bytes, read_run, write_run

#: Made-up texts: null, empty, blank, copies, special strings, a piece mark, odd letters, long runs.
TEXTS = [
    None, "", " ", "  two  spaces \n\n\tand tabs ", "The cat sat on the mat.", "The cat sat on the mat.",
    "the MAT <|endoftext|> and </s> <0x41>", "a▁b", "naïve café ﬁ é \x00 \U0001f469‍\U0001f680 漢字かな", "x" * 3000,
    "internationalisation " * 500, "!!!???" * 40,
]


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as source:
        return source.read()


@pytest.fixture(scope="module")
def files():
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def plain_alignment(texts, byte_file, piece_file):
    """Each text's figures, by loops over its tokens."""
    side_a = Tokenizer.from_str(byte_file.decode())
    side_a.encode_special_tokens = True
    side_b = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
    of = printable_bytes()

    def groups(text):
        if not text:
            return []
        a = [(i, bytes(of[c] for c in side_a.id_to_token(i))) for i in side_a.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in side_b.encode(text):
            piece = side_b.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if side_b.is_byte(i) else piece.replace("▁", " ").encode()))
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            return []
        ends = [set(np.cumsum([len(t) for _, t in side]).tolist()) for side in (a, b)]
        shared = sorted(ends[0] & ends[1])
        out = [([], []) for _ in shared]
        for which, side in enumerate((a, b)):
            end = 0
            for i, t in side:
                end += len(t)
                out[next(g for g, s in enumerate(shared) if end <= s)][which].append(i)
        return out

    found = [groups(t) for t in texts]
    linked = [Counter((a, b) for left, right in g for a in left for b in right) for g in found]
    count = Counter(pair for one in linked for pair in one)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    rows = []
    for g, pairs in zip(found, linked, strict=True):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in g)
        rows.append((
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), pairs.total(),
            sum(n for p, n in pairs.items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in pairs.items()),
            hashlib.sha256(text.encode()).hexdigest() if g else "",
        ))
    return rows


#: The second case has many runs, several rounds of merging and several tasks a part.
@pytest.mark.parametrize("limits", [{}, {"run_bytes": 40, "most_runs": 3, "task_bytes": 60}])
def test_alignment_equals_plain_loops(spark, files, limits):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, run string")
    found = {r[0]: tuple(r)[1:] for r in align_tokens(docs.repartition(3), *files, **limits).collect()}
    expected = plain_alignment(TEXTS, *files)
    assert [found[i] for i in range(len(TEXTS))] == expected
    assert expected[7][0] == 0 and expected[8][0] > 0


def test_no_documents(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id string, text string"), *files).count() == 0


def test_merged_runs_add_up(monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", 3)
    rng = np.random.default_rng(5)
    total, runs = Counter(), []
    for _ in range(7):
        keys = np.unique(rng.integers(0, 50, rng.integers(0, 30)))
        counts = rng.integers(1, 9, len(keys))
        total.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
        runs.append(read_run(*write_run(keys, counts).values()))
    merged = [(k, c) for keys, counts in merge_runs(runs) for k, c in zip(keys.tolist(), counts.tolist(), strict=True)]
    assert merged == sorted(total.items())


def test_wide_groups_link_every_token(files, monkeypatch):
    sides = alignment.ByteTokenizer(files[0]), alignment.PieceTokenizer(files[1])
    found = alignment.align([t.encode() for t in TEXTS[8:]], *sides)
    expected = alignment.links(found, 1 << 15, 9)
    monkeypatch.setattr(alignment, "WIDE_GROUP", 1)
    assert all(np.array_equal(x, y) for x, y in zip(alignment.links(found, 1 << 15, 9), expected, strict=True))
