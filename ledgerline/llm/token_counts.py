"""Token counts of the sections of a document, from one encoding of the whole document.

Encoding each section alone gives other tokens than encoding the document, since tokens cross
section borders. Here the document is encoded once, every token gets its span of characters, and the
spans are joined with those of the sections. A token that crosses a border counts for the
section that holds its first character, so counts add up to the document's.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.tables import read, through_pandas

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OUTSIDE = -1


@cache
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file's content, and the length of each token in bytes."""
    tokens = {base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines()) if t}
    sizes = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
    sizes[list(tokens.values())] = [len(t) for t in tokens]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={}), sizes


def token_starts(text: str, ranks: bytes) -> np.ndarray:
    """The place in ``text`` of each token's first character."""
    encoding, sizes = _encoding(ranks)
    lengths = sizes[encoding.encode_ordinary(text)]
    first = np.cumsum(lengths) - lengths
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    if len(data) == len(text):
        return first
    return (np.cumsum((data & 0xC0) != 0x80) - 1)[first]  # a token may begin inside a character: that character counts


def line_spans(text: str) -> np.ndarray:
    """``start, end`` of each line, its line feed included."""
    ends = np.cumsum([len(x) + 1 for x in text.split("\n")])
    return np.column_stack((np.concatenate(([0], ends[:-1])), np.minimum(ends, len(text))))


def count_tokens(text: str, spans: np.ndarray, ranks: bytes) -> tuple[np.ndarray, int]:
    """Tokens of each span, and tokens that begin in none. Spans are ascending and don't overlap."""
    if not text:
        return np.zeros(len(spans), dtype=np.int64), 0
    starts = token_starts(text, ranks)
    at = np.searchsorted(spans[:, 0], starts, side="right") - 1
    inside = (at >= 0) & (starts < spans[at, 1]) if len(spans) else np.zeros(len(starts), dtype=bool)
    return np.bincount(at[inside], minlength=len(spans)), int((~inside).sum())


def section_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Return ``doc_id, section, start, end, n_tokens`` for each section of ``docs(doc_id, text)``.

    Sections are the document's lines, or the ascending spans of a column ``sections``, an array of structs
    ``start, end`` in characters. Tokens outside all of them make a row with section -1, if there are any. A null text
    counts as empty, and an empty text has one empty line. ``ranks_file`` is read where this function is called and
    its content sent to the tasks.
    """
    with open(ranks_file, "rb") as f:
        ranks = f.read()
    own = "sections" in docs.columns

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = []
            for i, (doc_id, text) in enumerate(zip(frame["doc_id"], frame["text"])):
                text = text or ""
                given = frame["sections"].iloc[i] if own else None
                spans = line_spans(text) if not own else np.array(
                    [(s["start"], s["end"]) for s in (given if given is not None else [])], dtype=np.int64).reshape(-1, 2)
                counts, outside = count_tokens(text, spans, ranks)
                section = np.arange(len(spans))
                if outside:
                    section, counts = np.append(section, OUTSIDE), np.append(counts, outside)
                    spans = np.vstack((spans, (0, len(text))))
                parts.append((doc_id, section, spans, counts))
            if parts:
                yield pd.DataFrame({
                    "doc_id": pd.Series([p[0] for p in parts], dtype=frame["doc_id"].dtype).repeat([len(p[1]) for p in parts]).values,
                    "section": np.concatenate([p[1] for p in parts]), "start": np.concatenate([p[2][:, 0] for p in parts]),
                    "end": np.concatenate([p[2][:, 1] for p in parts]), "n_tokens": np.concatenate([p[3] for p in parts])})

    return through_pandas(docs.select("doc_id", "text", *["sections"] * own), count,
                          "doc_id string, section int, start long, end long, n_tokens long")


def document_line_tokens(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Tokens of each line of ``documents``, by the rank file given or the one in the folder ``TOKENIZER_DIR``."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return section_tokens(read(spark, tables_dir, "documents"), ranks_file)
