"""Find licence phrases and notices in texts with a suffix automaton.

One automaton holds every part of every template. Reading a text through it
gives, at each word, the longest run of words ending there that some template
contains. Runs that end with a whole phrase are places of that phrase; long
runs of one template, in order and close together, are chained into a span.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattline.llm import text

#: Short phrases by which a licence is named.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of common licence notices, matched in part and with changes.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "apache-2.0-notice": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
    "gpl-3.0": "licensed under the GNU General Public License, version 3",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mit-released": "Released under the MIT License",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


@dataclass
class _State:
    length: int
    link: int
    step: dict[int, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)
    phrases: list[tuple[int, int]] = field(default_factory=list)


class TemplateAutomaton:
    """Suffix automaton over the words of all phrases and notices."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], least_run: int = 3, most_gap: int = 6, least_cover: float = 0.6) -> None:
        self.least_run, self.most_gap, self.least_cover = least_run, most_gap, least_cover
        self.labels = [*phrases.values(), *notices]
        hashes, bounds = text.words(pa.array([*phrases, *notices.values()], pa.string()))
        self.vocabulary, codes = np.unique(hashes, return_inverse=True)
        self.lengths = np.diff(bounds).tolist()
        self.states = [_State(0, -1)]
        self.pairs = np.zeros((len(self.vocabulary), len(self.vocabulary)), bool)
        for template, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:])):
            own = codes[start:stop].tolist()
            self.pairs[own[:-1], own[1:]] = True
            last = 0
            for place, code in enumerate(own):
                last = self._extend(last, code)
                self.states[last].ends.setdefault(template, place)
        # Longer states first: what ends in a state also ends in its link's.
        order = sorted(range(1, len(self.states)), key=lambda s: -self.states[s].length)
        for number in order:
            for template, place in self.states[number].ends.items():
                above = self.states[self.states[number].link].ends
                above[template] = min(place, above.get(template, place))
        self.notices = range(len(phrases), len(self.labels))
        for phrase, (start, stop) in enumerate(zip(bounds[: len(phrases)], bounds[1:])):
            state = 0
            for code in codes[start:stop].tolist():
                state = self.states[state].step[code]
            self.states[state].phrases.append((phrase, int(stop - start)))
        for number in reversed(order):
            self.states[number].phrases += self.states[self.states[number].link].phrases

    def _extend(self, last: int, code: int) -> int:
        states = self.states
        known = states[last].step.get(code)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        if known is None:
            states.append(_State(states[last].length + 1, 0))
            new = len(states) - 1
        else:
            new = -1
        walk = last
        while walk >= 0 and code not in states[walk].step:
            states[walk].step[code] = new
            walk = states[walk].link
        if walk < 0:
            return new
        target = states[walk].step[code]
        if states[target].length != states[walk].length + 1:
            states.append(_State(states[walk].length + 1, states[target].link, dict(states[target].step)))
            copy = len(states) - 1
            while walk >= 0 and states[walk].step.get(code) == target:
                states[walk].step[code] = copy
                walk = states[walk].link
            states[target].link = copy
            target = copy
        if new < 0:
            return target
        states[new].link = target
        return new

    def statistics(self, codes: list[int]) -> list[tuple[int, int]]:
        """At each word, the automaton's state and the length of the longest template run that ends there."""
        states, state, length, out = self.states, 0, 0, []
        for code in codes:
            while state and code not in states[state].step:
                state = states[state].link
                length = states[state].length
            if code in states[state].step:
                state, length = states[state].step[code], length + 1
            out.append((state, length))
        return out

    def scan(self, column: pa.Array) -> tuple[list, list, list]:
        """Per text: number of words, phrase places and notice spans."""
        words, bounds = text.words(column)
        counts = np.diff(bounds)
        codes = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[codes] == words
        # Only stretches in which each pair of neighbours stands in a template can hold two words or more of it.
        joined = known[:-1] & known[1:] & self.pairs[codes[:-1], codes[1:]]
        inner = bounds[(bounds > 0) & (bounds < len(words))]
        joined[inner - 1] = False
        edges = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
        places: list[list[dict]] = [[] for _ in counts]
        runs: list[list[tuple]] = [[] for _ in counts]
        rows = np.searchsorted(bounds, edges[::2], side="right") - 1
        for row, start, stop in zip(rows.tolist(), edges[::2].tolist(), (edges[1::2] + 1).tolist()):
            found = self.statistics(codes[start:stop].tolist())
            base = start - int(bounds[row])
            for at, (state, length) in enumerate(found):
                places[row] += [
                    {"label": self.labels[phrase], "start": base + at - size + 1}
                    for phrase, size in self.states[state].phrases
                    if size <= length
                ]
                ends = at + 1 == len(found) or found[at + 1][1] <= length
                if ends and length >= self.least_run:
                    runs[row] += [
                        (template, base + at - length + 1, base + at + 1, place - length + 1)
                        for template, place in self.states[state].ends.items()
                        if template in self.notices
                    ]
        return counts.tolist(), places, [self._chained(own) for own in runs]

    def _chained(self, runs: list[tuple]) -> list[dict]:
        """Join runs (template, start, stop, place in the template) that follow each other in text and template."""
        spans = []
        chain: list[int] | None = None

        def close() -> None:
            if chain and chain[3] >= self.least_cover * self.lengths[chain[0]]:
                spans.append(
                    {"label": self.labels[chain[0]], "start": chain[1], "stop": chain[2], "cover": chain[3] / self.lengths[chain[0]]}
                )

        for template, start, stop, place in sorted(runs):
            size = stop - start
            if chain and template == chain[0] and 0 <= start - chain[2] <= self.most_gap and place >= chain[4]:
                chain = [template, chain[1], stop, chain[3] + size, place + size]
            else:
                close()
                chain = [template, start, stop, size, place + size]
        close()
        return spans


def scan_licences(
    docs: DataFrame, text_col: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES
) -> DataFrame:
    """Add n_words, phrases (label, start) and notices (label, start, stop, cover) to every row.

    Words are runs of ASCII letters, digits and non-ASCII characters, counted
    from 0, ASCII case ignored. `phrases` lists every place at which a phrase
    stands word for word; `notices` the spans that cover at least 60 % of a
    notice's words, with the covered share. A null or empty text has none.
    Existing columns of these names are replaced.
    """
    kinds = {
        "n_words": "long",
        "phrases": "array<struct<label:string,start:long>>",
        "notices": "array<struct<label:string,start:long,stop:long,cover:double>>",
    }
    place = pa.struct([("label", pa.string()), ("start", pa.int64())])
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("cover", pa.float64())])

    def apply(automaton: TemplateAutomaton, column: pa.Array) -> tuple:
        counts, places, spans = automaton.scan(column)
        return counts, pa.array(places, pa.list_(place)), pa.array(spans, pa.list_(span))

    return text.with_results(docs, text_col, TemplateAutomaton(phrases, notices), apply, kinds)
