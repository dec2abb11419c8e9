"""Licence notices in documents, by likeness to templates.

A whole text, and each of its lines, is compared with every template of similar
length by the Dice coefficient of their sets of adjacent word pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import text_arrays
from granary.settings import prepare

#: Common licence notices by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
LINE_END = 10


def _scan(names: list[str], texts: list[str], least: float):
    words, offsets = text_arrays.word_hashes(pa.array(texts, pa.string()), text_arrays.PUNCTUATION)
    pairs, at = text_arrays.distinct(*text_arrays.shingles(words, offsets, 2), len(texts))
    sizes, owner = np.diff(at), np.repeat(np.arange(len(texts)), np.diff(at))
    order = np.argsort(pairs, kind="stable")
    pairs, owner = pairs[order], owner[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_arrays.blocks(batch, "text"):
                data, bounds = text_arrays.text_bytes(block.column("text"))
                hashes, starts, _ = text_arrays.hashed_words(data, bounds, text_arrays.PUNCTUATION)
                lines = np.unique(np.concatenate([bounds, np.flatnonzero(data == LINE_END)]))
                found: list[dict[str, float]] = [{} for _ in range(block.num_rows)]
                for cuts in (bounds, lines):
                    _match(hashes, np.searchsorted(starts, cuts), np.searchsorted(bounds, cuts[:-1], "right") - 1, found)
                best = [sorted(x.items(), key=lambda m: (-m[1], m[0])) for x in found]
                kind = pa.list_(pa.struct([("licence", pa.string()), ("likeness", pa.float64())]))
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), pa.array([[{"licence": k, "likeness": v} for k, v in x] for x in best], kind)], ["id", "matches"]
                )

    def _match(hashes: np.ndarray, offsets: np.ndarray, text: np.ndarray, found: list[dict[str, float]]) -> None:
        # A coefficient of at least d needs sets whose sizes are within a factor of (2 - d) / d.
        factor = (2 - least) / least
        lengths = np.diff(offsets)
        maybe = np.flatnonzero(lengths >= max(sizes[sizes > 0].min(initial=1) / factor, 1))
        if not len(maybe):
            return
        n = lengths[maybe]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - offsets[maybe], n)
        own, own_at = text_arrays.distinct(*text_arrays.shingles(hashes[at], np.concatenate([[0], np.cumsum(n)]), 2), len(maybe))
        piece = np.repeat(np.arange(len(maybe)), np.diff(own_at))
        fits = np.diff(own_at)[piece] <= sizes.max(initial=0) * factor
        own, piece = own[fits], piece[fits]
        first, last = np.searchsorted(pairs, own, "left"), np.searchsorted(pairs, own, "right")
        hits = last - first
        template = owner[np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits - first, hits)]
        both, shared = np.unique(np.repeat(piece, hits) * len(names) + template, return_counts=True)
        likeness = 2 * shared / (np.diff(own_at)[both // len(names)] + sizes[both % len(names)])
        for code, value in zip(both[likeness >= least].tolist(), likeness[likeness >= least].tolist(), strict=True):
            matches, name = found[text[maybe[code // len(names)]]], names[code % len(names)]
            matches[name] = max(value, matches.get(name, 0.0))

    return run


def scan_licences(
    documents: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    id_column: str = "doc_id",
    text_column: str = "text",
    least: float = 0.8,
) -> DataFrame:
    """Find licence texts: per document its id, ``licence`` (the template most like a
    line or the whole of it; ties: the first by name), ``likeness`` (their Dice
    coefficient, ``least`` or more) and ``matches`` (all such templates, best first).

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case.
    Templates without words match nothing. Null and empty texts, and texts unlike all
    templates, have no licence. Repeated rows are judged alike; other columns are not read.
    """
    prepare(documents.sparkSession)
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, matches array<struct<licence: string, likeness: double>>"
    found = source.mapInArrow(_scan(list(templates), list(templates.values()), least), schema)
    best = F.try_element_at("matches", F.lit(1))
    return found.select(F.col("id").alias(id_column), best["licence"].alias("licence"), best["likeness"].alias("likeness"), "matches")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of all ``documents``."""
    return scan_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
