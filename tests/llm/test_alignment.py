"""Token alignment against one made token by token over whole texts. The texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from oddsbook.llm import alignment
from tokenizers import Tokenizer

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "  two  spaces ", "a", "it's, isn't it?", "\t\n tabs\n\nand lines \n", "Straße über Wörter", "<|endoftext|> <s> <0x41>",
         "spelled with ▁ inside", "nul\0byte", "ends with space ", "\U0001f600\U0001f600 emoji", "x" * 700, "word " * 300]


def brute_force(texts):
    bpe, pieces = Tokenizer.from_file(BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    bpe.encode_special_tokens = True
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    characters = {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    rows, total = [], Counter()
    for text in texts:
        spans, groups = [], []
        if text:
            a = [(i, bytes(characters[c] for c in bpe.id_to_token(i))) for i in bpe.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                  else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                for tokens in (a, b):
                    at, spanned = 0, []
                    for i, t in tokens:
                        spanned.append((i, at, at := at + len(t)))
                    spans.append(spanned)
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e] if spans else []
        total.update(links)
        start = 0
        for end in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}) if spans else []:
            groups.append("|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in spans))
            start = end
        rows.append((*map(len, spans or ([], [])), groups, links))
    best = {}
    for (i, j), n in total.items():
        best[j] = max(best.get(j, 0), n)
    return [(a, b, len(g), len(ls), sum(total[x] == best[x[1]] for x in ls), sum(total[x] for x in ls),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for a, b, g, ls in rows]


@pytest.mark.parametrize("range_chars", [7, 40, 10 ** 6])
def test_equals_tokens_laid_over_each_other(spark, range_chars):
    rng = random.Random(range_chars)
    words = ["the", "über", "can't", "(x)", "don't,", "  ", "12345", "\n", "antidisestablishmentarianism", "é", "日本語"]
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    found = {r[0]: tuple(r)[1:] for r in alignment.align(docs.repartition(3), BPE, PIECES, range_chars).collect()}
    for i, expected in enumerate(brute_force(texts)):
        assert found[i] == expected, texts[i]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    found = alignment.align(docs, BPE, PIECES).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in found) == [(0, 0, 0), (0, 2, 6), (1, 2, 6), (1, 2, 6)]
    assert alignment.align(docs.where("false"), BPE, PIECES).count() == 0
