"""Finding license notices in texts, also misspelt ones.

Notices are searched for with a bounded number of edits. Cut into one piece
more than edits are allowed, a notice must have at least one piece left
unharmed, so an automaton over all pieces finds every place worth a look in
one pass. There the regex library's bounded-error matching decides.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# ASCII digits and letters, and every character beyond ASCII.
WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")

# Word sequences that name a license without doubt.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Short notices as they stand in files and on pages, in lower case without punctuation.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by 4 0": "cc-by",
    "licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "licensed under a creative commons attribution sharealike": "cc-by-sa",
    "licensed under a creative commons attribution 4 0": "cc-by",
    "dedicated to the public domain": "public-domain",
}
# Words that tell licenses apart; no edit may touch them.
TELLING = frozenset("mit apache lesser affero mozilla cc by nc sa nd attribution noncommercial sharealike noderivatives".split())
# One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 12

MATCH_TYPE = "array<struct<label:string,first_word:bigint,last_word:bigint,edits:int,score:double>>"


@cache
def _search(notices: tuple[tuple[str, str], ...], chars_per_edit: int):
    """An automaton over the pieces of all notices, and for each notice its pattern, label and edits."""
    import ahocorasick
    import regex

    automaton, compiled, pieces = ahocorasick.Automaton(), [], {}
    for number, (notice, label) in enumerate(notices):
        edits = len(notice) // chars_per_edit
        pattern = regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits}}}(?![^ ])")
        compiled.append((pattern, label, edits, len(notice)))
        cuts = [len(notice) * k // (edits + 1) for k in range(edits + 2)]
        for start, end in zip(cuts, cuts[1:]):
            pieces.setdefault(notice[start:end], []).append((number, start, end))
    for piece, places in pieces.items():
        automaton.add_word(piece, places)
    automaton.make_automaton()
    return automaton, compiled


def telling(words: str, versioned: bool) -> list[str]:
    """The words of a notice that say which license it names; with ``versioned``, also its first number."""
    found = words.split()
    return [w for w in found if w in TELLING] + [w for w in found if w.isdigit()][:versioned]


def fuzzy_notices(words: str, notices: dict[str, str] = NOTICES, chars_per_edit: int = CHARS_PER_EDIT):
    """``start, end, label, edits, length`` of the notices in space-joined words, none overlapping.

    Words that tell licenses apart must match exactly, and so must the version
    where a label has one. Where several notices fit one place, the one with
    the fewest edits for its length stays.
    """
    automaton, compiled = _search(tuple(notices.items()), chars_per_edit)
    own_words = [telling(notice, label[-1].isdigit()) for notice, label in notices.items()]
    found, done = [], [0] * len(compiled)
    for last, places in automaton.iter(words):
        for number, start, end in places:
            pattern, label, most, length = compiled[number]
            begin = last + 1 - end  # where the notice starts if nothing is inserted or left out
            if begin + start < done[number]:
                continue  # the piece belongs to a match that an earlier one has found
            # Just the place of one notice, so that the time for a text grows with its length.
            match = pattern.search(words, max(0, begin - most), begin + length + most)
            if match and telling(match[0], label[-1].isdigit()) == own_words[number]:
                edits = sum(match.fuzzy_counts)
                found.append((edits / length, -length, *match.span(), label, edits))
                done[number] = match.end()
    kept: list[tuple] = []
    for _, length, start, end, label, edits in sorted(found):
        at = bisect(kept, (start, end))
        if (not at or kept[at - 1][1] <= start) and (at == len(kept) or end <= kept[at][0]):
            kept.insert(at, (start, end, label, edits, -length))
    return kept


def scan(text: str, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES):
    """Number of words, and ``first_word, last_word, label, edits, score`` for the phrases and for the notices."""
    found = WORD.findall(text.translate(LOWER))
    words = " ".join(found)
    framed, exact = f" {words} ", []
    for phrase, label in phrases.items():
        at, first, before = framed.find(f" {phrase} "), 0, 0
        while at >= 0:
            first, before = first + framed.count(" ", before, at), at
            exact.append((first, first + phrase.count(" "), label, 0, 1.0))
            at = framed.find(f" {phrase} ", at + 1)
    fuzzy, first, before = [], 0, 0
    for start, end, label, edits, length in fuzzy_notices(words, notices):
        first, before = first + words.count(" ", before, start), start
        fuzzy.append((first, first + words.count(" ", start, end), label, edits, 1 - edits / length))
    return len(found), sorted(exact), fuzzy


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_words, phrases, notices`` of every row.

    ``phrases`` and ``notices`` list what was found with its label, first and
    last word (from 0), edits and score (1 for an exact match). A null or
    empty text has no words and empty lists; repeated rows and null ids are
    kept.
    """
    place = pa.struct(
        [("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int32()), ("score", pa.float64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scanned = [scan(text.as_py() or "", phrases, notices) for text in batch.column(1)]
            as_rows = lambda found: [
                {"label": label, "first_word": first, "last_word": last, "edits": edits, "score": score}
                for first, last, label, edits, score in found
            ]
            lists = [pa.array([as_rows(s[k]) for s in scanned], pa.list_(place)) for k in (1, 2)]
            counts = pa.array([s[0] for s in scanned], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, *lists], ["doc_id", "n_words", "phrases", "notices"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"doc_id long, n_words long, phrases {MATCH_TYPE}, notices {MATCH_TYPE}")
