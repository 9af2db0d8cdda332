"""Finding licence notices in texts with a positional index of rare licence words.

Every notice has a key phrase that must stand in the text.  The index lists the two
words of each key phrase that the fewest notices have, with their places.  A text
looks up those of its words that the index holds; each suggests where a notice would
begin, and where both words of a notice agree, the notice is compared word by word:
its key phrase must be whole, and enough of its other words in place.  The rare words
are part of the key phrase, so no notice is missed that a comparison at every word
would find, and what a text is labelled never depends on the other texts.

Everything is built from SQL functions within each row: texts are neither joined nor
shuffled.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence by themselves, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, wording and key phrase of the notices that licences ask to be put into files.
NOTICES = (
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", "gnu affero general public license"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", "except in compliance with the license"),
    ("artistic", "under the terms of the artistic license", "the artistic license"),
    ("boost", "distributed under the boost software license version 1 0", "boost software license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software", "used to endorse or promote products derived from this software"),
    ("bsd", "released under the bsd license", "bsd license"),
    ("cc-by", "licensed under cc by 4 0", "licensed under cc by 4"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "licensed under cc by nc"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "licensed under cc by sa"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work", "waived all copyright and related or neighboring rights"),
    ("epl", "under the terms of the eclipse public license", "eclipse public license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license as published by"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software", "in no event will the authors be held liable"),
    ("agpl", "spdx license identifier agpl 3 0", "spdx license identifier agpl"),
    ("apache", "spdx license identifier apache 2 0", "spdx license identifier apache"),
    ("bsd", "spdx license identifier bsd", "spdx license identifier bsd"),
    ("epl", "spdx license identifier epl 2 0", "spdx license identifier epl"),
    ("gpl", "spdx license identifier gpl", "spdx license identifier gpl"),
    ("isc", "spdx license identifier isc", "spdx license identifier isc"),
    ("lgpl", "spdx license identifier lgpl", "spdx license identifier lgpl"),
    ("mit", "spdx license identifier mit", "spdx license identifier mit"),
    ("mpl", "spdx license identifier mpl 2 0", "spdx license identifier mpl"),
    ("unlicense", "spdx license identifier unlicense", "spdx license identifier unlicense"),
    ("zlib", "spdx license identifier zlib", "spdx license identifier zlib"),
)

_CUT = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


class NoticeIndex:
    """Notices with the weights of their words and the places of their rare words.

    A word weighs the more, the fewer notices have it.  ``rarest`` and ``second`` map
    the rarest and second rarest word of each key phrase to notices and its place there.
    """

    def __init__(self, notices: Sequence[tuple[str, str, str]]):
        self.labels = [label for label, _, _ in notices]
        self.words = [text.split() for _, text, _ in notices]
        having = Counter(w for words in self.words for w in set(words))
        idf = {w: math.log(1 + len(notices) / n) for w, n in having.items()}
        self.weights = [[idf[w] / sum(idf[v] for v in words) for w in words] for words in self.words]
        self.keys: list[list[int]] = []
        self.rarest: dict[str, list[tuple[int, int]]] = {}
        self.second: dict[str, list[tuple[int, int]]] = {}
        for n, (_, _, phrase) in enumerate(notices):
            words, key = self.words[n], phrase.split()
            start = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
            self.keys.append([start, len(key)])
            # Of equally rare words, long ones are less common in other texts.
            first, then = sorted(set(key), key=lambda w: (-idf[w], -len(w), w))[:2]
            self.rarest.setdefault(first, []).append((n, words.index(first, start)))
            self.second.setdefault(then, []).append((n, words.index(then, start)))

    def beginnings(self, words: Column, places: Column, postings: dict[str, list[tuple[int, int]]]) -> Column:
        """Where notices would begin by their words at ``places``, as ``beginning * notices + notice``."""
        many = len(self.words)
        listed = F.lit([[n - at * many for n, at in found] for found in postings.values()])
        which = lambda p: F.array_position(F.lit(list(postings)), F.get(words, p)).cast("int") - 1
        suggested = F.transform(places, lambda p: F.transform(F.get(listed, which(p)), lambda e: p.cast("bigint") * many + e))
        return F.flatten(F.array_compact(suggested))

    def match(self, words: Column, code: Column) -> Column:
        """Label of the suggested notice, the weight of its words in place, and whether its key phrase is whole."""
        many = len(self.words)
        notice = F.pmod(code, F.lit(many)).cast("int")
        begin = ((code - notice) / many).cast("int")
        in_place = F.transform(F.get(F.lit(self.words), notice), lambda w, i: F.get(words, begin + i).eqNullSafe(w))
        weights = F.zip_with(in_place, F.get(F.lit(self.weights), notice), lambda there, x: F.when(there, x).otherwise(0.0))
        key = F.get(F.lit(self.keys), notice)
        return F.struct(
            F.get(F.lit(self.labels), notice).alias("label"),
            F.aggregate(weights, F.lit(0.0), lambda total, x: total + x).alias("share"),
            F.forall(F.slice(in_place, F.get(key, F.lit(0)) + 1, F.get(key, F.lit(1))), lambda there: there).alias("has_key"),
        )


def phrase_places(words: Column, places: Column, phrase: str) -> Column:
    """Those of the places at which the words of a phrase stand next to each other."""

    def stands(p: Column) -> Column:
        here = F.lit(True)
        for k, part in enumerate(phrase.split()):
            here &= F.get(words, p + k).eqNullSafe(part)
        return here

    return F.filter(places, stands)


def licence_labels(docs: DataFrame, notices: Sequence[tuple[str, str, str]] = NOTICES, min_share: float = 0.6) -> DataFrame:
    """One row per document with the licences its text names.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (places of the plain
    phrases, words counted from 0); ``base_labels`` (of the phrases) and ``labels``
    (of the notices too), distinct, sorted and joined by commas; ``score``, the weight
    share of the best notice in the text, at least 0.5 with a plain phrase.

    ``notices`` are (label, wording, key phrase) in lower-case words; a key phrase is
    part of its wording and has at least two different words.  A notice counts if its
    key phrase is whole and ``min_share`` of its weight is in place.  Upper-case
    ASCII letters count as lower-case ones.  Null and empty texts have no words, empty
    labels and a score of 0.  Repeated rows give repeated results; other columns are
    ignored.
    """
    index = NoticeIndex(notices)
    looked_up = sorted({*index.rarest, *index.second, *(p.split()[0] for p in PHRASES)})
    words, places = F.col("words"), F.col("places")
    text = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    split = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.filter(F.split(text, _CUT), lambda w: w != "").alias("words"))
    rare = split.withColumn("places", F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(looked_up), i))))
    suggested = F.array_intersect(index.beginnings(words, places, index.rarest), index.beginnings(words, places, index.second))
    found = rare.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.filter(
            F.transform(suggested, lambda code: index.match(words, code)), lambda m: m["has_key"] & (m["share"] >= min_share)
        ).alias("matches"),
        *(phrase_places(words, places, p).alias(label) for p, label in PHRASES.items()),
    )
    base_places = F.concat(*PHRASES.values())
    base = F.array_compact(F.array(*(F.when(F.size(c) > 0, F.lit(c)) for c in PHRASES.values())))
    best = F.least(F.lit(1.0), F.coalesce(F.array_max("matches.share"), F.lit(0.0)))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base_places).cast("bigint").alias("n_base"),
        F.array_min(base_places).cast("bigint").alias("first_word"),
        F.array_max(base_places).cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, F.col("matches.label"))), ",").alias("labels"),
        F.greatest(best, F.when(F.size(base_places) > 0, 0.5).otherwise(0.0)).alias("score"),
    )
