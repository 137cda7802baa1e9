"""Search for license notices in documents by an exact set-similarity join.

The notices to look for are word sets, as are blocks of a document's
words.  A block matches a notice if it holds at least a set share of the
notice's words (its containment).  Three filters find every such block
without comparing all of them:

* prefix: words are put in one order for the whole corpus, rarest first.  A
  match has at least one of a notice's first words, so only blocks around
  these rare words are looked at;
* length: a block with fewer distinct words than a match needs is left out;
* position: the comparison of a block ends where the words still to come
  could not make it a match.

The notices are a short list that every task gets; documents are never
compared with each other, so nothing but word counts is shuffled.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import terms, text_bytes

#: Phrases that name a license wherever their words follow each other.
PHRASES = [
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
    ("mit", "under the mit license"),
]

#: Opening sentences of common license notices.
NOTICES = [
    ("agpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsl-1", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the Software) to use, reproduce, display, distribute, execute, and transmit the Software"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("epl-2", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("gfdl", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2"),
    ("gpl-2", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("lgpl-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"),
    ("lgpl-3", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("lgpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
]

#: The public licenses of GNU and Creative Commons, whose notices differ in
#: little but the name, as words separated by spaces.  The version of a GNU
#: license stands at most twelve words after its name.
GNU_NAME = re.compile(
    rb"(?<= )(gnu (?:(lesser|library|affero) )?general public license )(?:(?:(?!gnu )[^ ]+ ){0,12}?v(?:ersion )?([23]) (?:(1) )?)?"
)
CC_NAME = re.compile(rb"(?<= )(creative commons attribution ((?:(?:non ?commercial|no ?deriv(?:ative)?s|share ?alike) )*))")
CC_TERMS = [("-nc", b"commercial"), ("-nd", b"deriv"), ("-sa", b"share")]


class Notice(NamedTuple):
    """A notice's distinct words, rarest first, how many a match needs, and its length in words."""

    label: str
    words: tuple[bytes, ...]
    required: int
    length: int

    @property
    def prefix(self) -> tuple[bytes, ...]:
        """The rarest words, of which every match has at least one."""
        return self.words[: len(self.words) - self.required + 1]


class Block(NamedTuple):
    """Words of a document that match a notice."""

    label: str
    first_word: int
    last_word: int
    shared: int
    containment: float
    #: Where the notice's words stand.
    places: tuple[int, ...]


def order_notices(notices: Iterable[tuple[str, str]], documents_with: dict[bytes, int], threshold: float) -> list[Notice]:
    """Notices with their words by ascending number of documents that hold them."""
    ordered = []
    for label, text in notices:
        found = terms(text.encode())
        words = sorted(set(found), key=lambda w: (documents_with.get(w, 0), w))
        if words:
            ordered.append(Notice(label, tuple(words), max(1, math.ceil(threshold * len(words) - 1e-9)), len(found)))
    return ordered


def shared_words(notice: Notice, block: set[bytes]) -> int:
    """How many of the notice's words the block holds, or 0 if too few for a match."""
    if len(block) < notice.required:
        return 0
    shared, left = 0, len(notice.words)
    for word in notice.words:
        left -= 1
        shared += word in block
        if shared + left < notice.required:
            return 0
    return shared


def _near_rare_words(notice: Notice, words: list[bytes]) -> list[int]:
    """Places of the notice's words that can lie in one window with a word of its prefix."""
    rare, wanted, window = set(notice.prefix), set(notice.words), 2 * notice.length
    found, end = [], 0
    for place in [i for i, word in enumerate(words) if word in rare]:
        start, end = max(end, place - window + 1), min(len(words), place + window)
        found += [i for i in range(start, end) if words[i] in wanted]
    return found


def _distinct_after(places: list[int], words: list[bytes], window: int) -> list[int]:
    """For the window that starts at each place, how many different words it has at the places."""
    inside, end, found = Counter(), 0, []
    for start in places:
        while end < len(places) and places[end] < start + window:
            inside[words[places[end]]] += 1
            end += 1
        found.append(len(inside))
        inside[words[start]] -= 1
        if not inside[words[start]]:
            del inside[words[start]]
    return found


def _shortest(places: list[int], words: list[bytes], shared: int) -> list[int]:
    """The first places that hold so many different words, without those before them that are not needed."""
    for _ in range(2):  # cut the end, then in reverse the start
        seen = set()
        for n, place in enumerate(places, 1):
            seen.add(words[place])
            if len(seen) == shared:
                break
        places = places[:n][::-1]
    return places


def matching_blocks(words: list[bytes], known: set[bytes], by_rare_word: dict[bytes, list[Notice]]) -> list[Block]:
    """The blocks that match a notice.

    A window twice as long as the notice slides over the text.  Where it
    matches, the block is the part of it from the first to the last word
    needed.  Blocks of one notice do not overlap, and every window that
    matches, wherever it starts, overlaps one of them.
    """
    found = []
    for notice in {notice for word in by_rare_word.keys() & known for notice in by_rare_word[word]}:
        if not shared_words(notice, known):
            continue
        window = 2 * notice.length
        places = _near_rare_words(notice, words)
        distinct = _distinct_after(places, words, window)
        at = 0
        while at < len(places):
            if distinct[at] < notice.required:
                at += 1
                continue
            best = max(range(at, bisect_left(places, places[at] + window)), key=distinct.__getitem__)
            inside = places[best : bisect_left(places, places[best] + window)]
            block = sorted(_shortest(inside, words, distinct[best]))
            found.append(Block(notice.label, block[0], block[-1], distinct[best], distinct[best] / len(notice.words), tuple(block)))
            at = bisect_right(places, block[-1])
    return sorted(found)


class Name(NamedTuple):
    """A license's name spelled out in a text."""

    family: str
    label: str
    first_word: int
    last_word: int


def license_names(words: list[bytes]) -> list[Name]:
    """Every GNU and Creative Commons license that a text names, labelled with its version or terms."""
    text = b" %b " % b" ".join(words)
    names = []
    for family, pattern in (("gpl", GNU_NAME), ("cc-by", CC_NAME)):
        word = end = 0
        for found in pattern.finditer(text):
            word, end = word + text.count(b" ", end, found.start()), found.start()
            if family == "gpl":
                kind, version, minor = found.group(2, 3, 4)
                label = {None: "gpl", b"affero": "agpl"}.get(kind, "lgpl")
                label += (f"-{version.decode()}" if version else "") + (f".{minor.decode()}" if minor else "")
            else:
                label = family + "".join(suffix for suffix, term in CC_TERMS if term in found[2])
            names.append(Name(family, label, word - 1, word - 2 + found[1].count(b" ")))
    return names


def best_labels(blocks: list[Block], words: list[bytes]) -> set[str]:
    """The licenses that the blocks of a text name.

    Notices of sibling licenses match each other's texts.  Where a block
    meets a name that tells them apart, the name counts.  Any other block is
    labelled like its notice, unless a better block explains its words.
    Notices that merely stand near each other match different words, and
    each names its license.
    """
    names = license_names(words) if blocks else []
    ordered = sorted(blocks, key=lambda x: x.first_word)
    starts = [x.first_word for x in ordered]
    longest = max((x.last_word - x.first_word for x in blocks), default=0)
    best = set()
    for x in ordered:
        if spelled := {n.label for n in names if n.family in x.label and n.first_word <= x.last_word and x.first_word <= n.last_word}:
            best |= spelled
            continue
        # Only these can overlap it, however many blocks a long text has.
        near = ordered[bisect_left(starts, x.first_word - longest) : bisect_right(starts, x.last_word)]
        better = [y for y in near if (y.shared, y.containment) > (x.shared, x.containment)]
        if all(2 * len(set(x.places).intersection(y.places)) <= len(x.places) for y in better):
            best.add(x.label)
    # A notice may repeat the name of a GNU license without its version.
    return {x for x in best if not (x.endswith("gpl") and any(y.startswith(f"{x}-") for y in best))}


def phrase_places(words: list[bytes], known: set[bytes], phrases: list[tuple[str, list[bytes]]]) -> list[dict]:
    """Each place where the words of a phrase follow each other."""
    found = []
    for label, phrase in phrases:
        if phrase and known.issuperset(phrase):
            found += [
                {"label": label, "first_word": i}
                for i, word in enumerate(words)
                if word == phrase[0] and words[i : i + len(phrase)] == phrase
            ]
    return found


def _documents_with(docs: DataFrame, vocabulary: frozenset[bytes], text_col: str) -> dict[bytes, int]:
    """For each word of the vocabulary, the number of documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                found.update(vocabulary & set(terms(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "docs"])

    counts = docs.select(text_col).mapInArrow(count, "word binary, docs bigint").groupBy("word").agg(F.sum("docs").alias("docs"))
    return {bytes(row["word"]): row["docs"] for row in counts.collect()}  # at most one row for each word of the notices


def scan_licenses(
    docs: DataFrame,
    notices: Iterable[tuple[str, str]] = tuple(NOTICES),
    phrases: Iterable[tuple[str, str]] = tuple(PHRASES),
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """License phrases and notices in each document.

    Returns a row for each document: ``id_col``; ``n_words``; ``phrases``
    (``label`` and ``first_word`` of each place, words counted from 0);
    ``blocks`` (``label``, ``first_word``, ``last_word``, ``shared`` words and
    ``containment`` of the blocks that hold at least ``threshold`` of a
    notice's words, see ``matching_blocks``) and ``labels`` (sorted and distinct, of the phrases and
    of the best matching blocks, see ``best_labels``).

    Words are runs of letters, digits and non-ASCII characters with A-Z in
    lower case.  A null or empty text has none and matches nothing; a very
    long one is scanned whole, in time in proportion to its length.  An
    empty table gives an empty result.
    Repeated rows are each scanned; other columns are ignored.  ``notices``
    and ``phrases`` are short lists of (label, text) that fit in every task.
    """
    notices, phrases = list(notices), [(label, terms(phrase.encode())) for label, phrase in phrases]
    vocabulary = frozenset(word for _, text in notices for word in terms(text.encode()))
    by_rare_word: dict[bytes, list[Notice]] = {}
    for notice in order_notices(notices, _documents_with(docs, vocabulary, text_col), threshold):
        for word in notice.prefix:
            by_rare_word.setdefault(word, []).append(notice)

    place = pa.struct([("label", pa.string()), ("first_word", pa.int32())])
    block = pa.struct([("label", pa.string()), ("first_word", pa.int32()), ("last_word", pa.int32()), ("shared", pa.int32()), ("containment", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, blocks, labels = [], [], [], []
            for text in text_bytes(batch.column(1)):
                words = terms(text)
                known = set(words)
                counts.append(len(words))
                places.append(phrase_places(words, known, phrases))
                found = matching_blocks(words, known, by_rare_word)
                blocks.append([dict(zip(block.names, x)) for x in found])
                labels.append(sorted(best_labels(found, words) | {x["label"] for x in places[-1]}))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(places, pa.list_(place)),
                    pa.array(blocks, pa.list_(block)),
                    pa.array(labels, pa.list_(pa.string())),
                ],
                ["id", "n_words", "phrases", "blocks", "labels"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(
            scan,
            f"id {id_type}, n_words bigint, phrases array<struct<label:string,first_word:int>>, "
            "blocks array<struct<label:string,first_word:int,last_word:int,shared:int,containment:double>>, labels array<string>",
        )
        .withColumnRenamed("id", id_col)
    )
