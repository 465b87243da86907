"""Detect license notices by phrase matching and an exact set containment join with templates.

Texts are split into overlapping blocks so that any template-length span fits inside one block.
Blocks and templates are represented as sets of tokens (word bigrams). A block matches if it
contains a given fraction of a template's tokens, which tolerates edited words and any line breaks.

Tokens are sorted by ascending frequency across all blocks in the corpus. Candidate pairs come from
prefix filtering in that order, are pruned by length and positional filters, and are then verified.
A word is a run of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.llm.arrays import (
    to_list_array,
    is_run_start,
    find_item_indices,
    to_struct_array,
)
from stockwarden.llm.texts import (
    ALPHANUMERIC,
    apply_in_chunks,
    split_words,
    text_bytes,
    lookup_word_ids,
)
from stockwarden.sources.scratch import materialize

# License names mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Standard notices and well-known excerpts from common licenses, mapped to their labels.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit-notice",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files": "mit-text",
    "This work is licensed under the GNU General Public License, version 3": "gpl-notice",
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU General Public License": "gpl-notice",
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "This work is licensed under a Creative Commons Attribution": "creative-commons",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Licensed under CC BY-SA": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "All rights reserved": "all-rights-reserved",
}

# Phrases and templates are shipped to every task, so their total word count is capped.
MAX_PATTERN_WORDS = 100_000

_SCAN_SCHEMA = (
    "n_words long, mentions array<struct<word: long, label: string>>,"
    " blocks array<struct<word: long, tokens: array<long>>>"
)


class _Patterns(NamedTuple):
    """Phrases and templates, dictionary-encoded with their shared vocabulary."""

    vocabulary: pa.Array
    phrases: list[np.ndarray]  # word IDs of each phrase
    phrase_labels: pa.Array
    pairs: (
        np.ndarray
    )  # sorted codes of all template bigrams; a token is an index into this array
    templates: list[np.ndarray]  # distinct tokens of each template
    stride: int  # number of words between block starts; each block is two strides long


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id, n_words, mentions, matches`` for each ``doc_id, text`` row.

    ``mentions`` lists the zero-based start index (``word``) and ``label`` of every phrase
    occurrence. ``matches`` lists the start index (``word``), ``label`` and ``containment`` for
    every block that contains at least ``threshold`` of a template's tokens. Both are sorted.

    Null and empty texts yield zero words and empty lists. Long texts are not truncated. Every
    input row produces a result, regardless of its ID or any duplicates. Tied templates are all
    listed. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    patterns = _compile_patterns(phrases, templates)
    scan_col = apply_in_chunks(
        partial(_scan_texts, patterns=patterns), _SCAN_SCHEMA, [text_bytes()]
    )
    scanned_df = documents.select("doc_id", scan_col.alias("scan")).select(
        "doc_id", "scan.*"
    )
    scanned_df = materialize(
        scanned_df.withColumn("row", F.monotonically_increasing_id())
    )
    blocks_df = scanned_df.select("row", F.inline("blocks"))
    matches_df = _match_templates(
        blocks_df, patterns, list(templates.values()), threshold
    )
    sorted_matches = F.sort_array(
        F.collect_set(F.struct("word", "label", "containment"))
    )
    joined_df = scanned_df.join(
        matches_df.groupBy("row").agg(sorted_matches.alias("matches")), "row", "left"
    )
    matches_col = F.coalesce("matches", F.array()).alias("matches")
    return joined_df.select("doc_id", "n_words", "mentions", matches_col)


def _compile_patterns(
    phrases: Mapping[str, str], templates: Mapping[str, str]
) -> _Patterns:
    words = split_words(pa.array([*phrases, *templates], pa.string()), ALPHANUMERIC)
    if words.offsets[-1] > MAX_PATTERN_WORDS:
        raise ValueError(
            f"phrases and templates may have {MAX_PATTERN_WORDS} words in all"
        )
    encoded = words.strings().dictionary_encode()
    word_ids = np.split(encoded.indices.to_numpy().astype(np.int64), words.offsets[1:])[
        :-1
    ]
    phrase_ids = word_ids[: len(phrases)]
    template_ids = word_ids[len(phrases) :]
    if any(len(ids) < 1 for ids in phrase_ids) or any(
        len(ids) < 2 for ids in template_ids
    ):
        raise ValueError("a phrase needs a word, and a template two")
    template_codes = [
        np.unique(ids[:-1] * len(encoded.dictionary) + ids[1:]) for ids in template_ids
    ]
    bigram_codes = np.unique(np.concatenate([np.zeros(0, np.int64), *template_codes]))
    return _Patterns(
        vocabulary=encoded.dictionary,
        phrases=phrase_ids,
        phrase_labels=pa.array(phrases.values(), pa.string()),
        pairs=bigram_codes,
        templates=[np.searchsorted(bigram_codes, codes) for codes in template_codes],
        stride=max(map(len, template_ids), default=1),
    )


def _scan_texts(texts: pa.Array, patterns: _Patterns) -> pa.Array:
    words = split_words(texts, ALPHANUMERIC)
    # Append an out-of-vocabulary sentinel to each text so phrases and bigrams cannot span texts.
    word_ids = np.insert(
        lookup_word_ids(words.strings(), patterns.vocabulary), words.offsets[1:], -1
    )
    offsets = words.offsets + np.arange(len(words.offsets))
    return to_struct_array(
        n_words=np.diff(words.offsets),
        mentions=_find_mentions(word_ids, offsets, patterns),
        blocks=_extract_blocks(word_ids, offsets, patterns),
    )


def _find_mentions(
    word_ids: np.ndarray, offsets: np.ndarray, patterns: _Patterns
) -> pa.Array:
    matches = [np.zeros((2, 0), np.int64)]
    for phrase_index, phrase in enumerate(patterns.phrases):
        positions = np.flatnonzero(word_ids == phrase[0])
        for shift, word in enumerate(phrase):
            positions = positions[word_ids[positions + shift] == word]
        matches.append([positions, np.full_like(positions, phrase_index)])
    positions, phrase = np.unique(np.concatenate(matches, axis=1), axis=1)
    word = positions - offsets[find_item_indices(offsets, positions)]
    mentions = to_struct_array(word=word, label=patterns.phrase_labels.take(phrase))
    return to_list_array(mentions, np.searchsorted(positions, offsets))


def _extract_blocks(
    word_ids: np.ndarray, offsets: np.ndarray, patterns: _Patterns
) -> pa.Array:
    """Split each text into blocks, keeping only template tokens since no others can match."""
    positions = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
    bigram_codes = (
        word_ids[positions] * len(patterns.vocabulary) + word_ids[positions + 1]
    )
    in_templates = np.isin(bigram_codes, patterns.pairs)
    positions = positions[in_templates]
    tokens = np.searchsorted(patterns.pairs, bigram_codes[in_templates])
    text_starts = offsets[find_item_indices(offsets, positions)]
    current_starts = positions - (positions - text_starts) % patterns.stride
    previous_starts = np.maximum(current_starts - patterns.stride, text_starts)
    radix = len(patterns.pairs) + 1
    starts, tokens = np.divmod(
        np.unique([previous_starts * radix + tokens, current_starts * radix + tokens]),
        radix,
    )
    block_offsets = np.append(np.flatnonzero(is_run_start(starts)), len(starts))
    starts = starts[block_offsets[:-1]]
    blocks = to_struct_array(
        word=starts - offsets[find_item_indices(offsets, starts)],
        tokens=to_list_array(tokens, block_offsets),
    )
    return to_list_array(blocks, np.searchsorted(starts, offsets))


def _match_templates(
    blocks_df: DataFrame, patterns: _Patterns, labels: list[str], threshold: float
) -> DataFrame:
    """Return ``row, word, label, containment`` for block-template pairs meeting the threshold."""
    frequencies = np.zeros(len(patterns.pairs), np.int64)
    for token, count in (
        blocks_df.select(F.explode("tokens")).groupBy("col").count().collect()
    ):
        frequencies[token] = count
    ranks = np.argsort(np.argsort(frequencies, kind="stable"))

    min_containment = Fraction(threshold).limit_denominator(10_000)
    template_rows = []
    for template_index, (label, tokens) in enumerate(zip(labels, patterns.templates)):
        required_overlap = math.ceil(min_containment * len(tokens))
        template_rows.append(
            (template_index, label, sorted(ranks[tokens].tolist()), required_overlap)
        )
    schema = "template int, label string, wanted array<long>, needed int"
    templates_df = blocks_df.sparkSession.createDataFrame(template_rows, schema)
    min_overlap = min(
        (required_overlap for *_, required_overlap in template_rows), default=1
    )

    rank_lookup = F.lit(ranks).cast("array<long>")
    ranked_df = blocks_df.filter(F.size("tokens") >= min_overlap).withColumn(
        "tokens",
        F.sort_array(
            F.transform("tokens", lambda token: rank_lookup[token.cast("int")])
        ),
    )
    prefix = F.posexplode(F.slice("tokens", 1, F.size("tokens") - min_overlap + 1))
    probes_df = ranked_df.select("*", prefix.alias("place", "token"))
    prefix = F.posexplode(F.slice("wanted", 1, F.size("wanted") - F.col("needed") + 1))
    index_df = templates_df.select(
        "template", "needed", prefix.alias("template_place", "token")
    )

    length_filter = F.size("tokens") >= F.col("needed")
    positional_filter = F.size("tokens") - F.col("place") >= F.col("needed")
    candidates_df = probes_df.join(F.broadcast(index_df), "token").filter(
        length_filter & positional_filter
    )
    deduplicated_df = candidates_df.select(
        "row", "word", "tokens", "template"
    ).distinct()
    overlap = F.size(F.array_intersect("tokens", "wanted"))
    verified_df = deduplicated_df.join(F.broadcast(templates_df), "template").filter(
        overlap >= F.col("needed")
    )
    containment = (overlap / F.size("wanted")).alias("containment")
    return verified_df.select("row", "word", "label", containment)
