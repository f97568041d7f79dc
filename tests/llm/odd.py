"""Odd documents, made up for the tests: NULLs, blanks, repeated rows, a long text and columns with clashing names."""

from __future__ import annotations

ODD_SCHEMA = "doc_id long, text string, lang string, words int, times string, failed string, good string, n long"


def odd_documents() -> list[tuple]:
    texts = [
        None, "", " \t\n ", "One", "one two", "One TWO. one two! One two\tthree four five six",
        "a b c d e f g a b c d e f g, a b c d e", "x" * 5000, "é É ß   \x1c ́ \U0001f600",
        "<|endoftext|> <|startoftext|>x it's we'LL Σας ΣΑΣ İ 12,5 #$% ...", " ".join(f"w{i % 7} w{i % 3}" for i in range(20_000)),
    ]
    rows = [(i, t, (None, "", "en", "de")[i % 4]) for i, t in enumerate(texts)]
    rows += [(i + 100, t, lang) for i, t, lang in rows] + rows[3:6] + [(None, "one two", "en"), (None, None, None)]
    return [(*r, 1, "t", "f", "g", 2) for r in rows]
