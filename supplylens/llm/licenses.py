"""License scans: find licence notices and whole licence texts in documents and name the licence.

A candidate block is the text around a mention of a licence, or the text from the opening words of a licence
on, across line breaks. It is compressed with each template as a zstandard raw dictionary: the more of
its wording a template holds, the smaller it gets. The templates are ranked by that, and the best ones are
aligned with the block word by word. The notice is the part of the block that aligns; what stands around it
does not count. Every word that names a licence or version must agree, and few others may differ.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.license_texts import FULL_TEXTS, NAMES, NOTICES

MENTION = r"(?i)\b(?:licen[cs]e|unlicense|copyleft|SPDX|public\s+domain|CC0|CC[ -]BY)"
#: First words of the whole licence texts.
OPENING = r"(?i)\b(?:permission\s+is\s+hereby\s+granted|permission\s+to\s+use,\s+copy|redistribution\s+and\s+use\s+in)"
WORD = re.compile(r"(?i)cc[ -]by(?:-\w\w)*|\w(?:[\w.-]*\w)?")
#: Characters of a candidate block on either side of a mention.
AROUND = 250
MAX_DIFFERENT = 0.34
#: Share of a whole licence text that must be there.
MIN_COVERED = 0.6
CONFIRMED = 5


class Notice(NamedTuple):
    start: int
    end: int
    license: str
    saved: float
    different: int
    matched: int
    missing: int


def words_of(text: str) -> list[tuple[str, int, int]]:
    """(lower-cased word, start, end) of each word."""
    return [(m[0].lower().replace("cc by", "cc-by"), m.start(), m.end()) for m in WORD.finditer(text)]


class Templates:
    """Wordings to compare blocks with; ``named`` ones are short and name their licence."""

    def __init__(self, wordings: dict[str, list[str]], named: bool):
        self.named = named
        self.alone = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.all = []
        for name, texts in wordings.items():
            for text in texts:
                data = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                packer = zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False)
                self.all.append((name, [word for word, _, _ in words_of(text)], packer))
        self.longest = max((len(text) for texts in wordings.values() for text in texts), default=0)

    def find(self, block: str) -> Notice | None:
        """The notice in ``block`` whose wording is closest to a template, if any is close enough."""
        data = " ".join(block.split()).encode()
        size = len(self.alone.compress(data))
        ranked = [(1 - len(packer.compress(data)) / size, name, words) for name, words, packer in self.all]
        ranked.sort(key=lambda x: (-x[0], x[1]))
        words = words_of(block)
        found = [self._confirm(words, *template) for template in ranked[:CONFIRMED]]
        ranks = [(x.different - x.matched + x.missing, -x.saved, x.license, x) for x in found if x]
        return min(ranks)[-1] if ranks else None

    def _confirm(
        self, words: list[tuple[str, int, int]], saved: float, name: str, template: list[str]
    ) -> Notice | None:
        match = SequenceMatcher(None, [word for word, _, _ in words], template, autojunk=False)
        best, run, last = (0, []), [], 0
        score = 0
        for piece in match.get_matching_blocks()[:-1]:
            score -= piece.a - last
            if score <= 0:
                score, run = 0, []
            score, run, last = score + piece.size, [*run, piece], piece.a + piece.size
            best = max(best, (score, run), key=lambda x: x[0])
        if not best[1]:
            return None
        first, last = best[1][0].a, best[1][-1].a + best[1][-1].size
        same = {k for piece in best[1] for k in range(piece.a, piece.a + piece.size)}
        other = [words[k][0] for k in range(first, last) if k not in same]
        if len(other) > MAX_DIFFERENT * (last - first):
            return None
        if self.named:
            named = {words[k][0] for k in same} & NAMES
            if named != NAMES & set(template) or NAMES & set(other):
                return None
        elif len(same) < MIN_COVERED * len(template):
            return None
        missing = 0 if self.named else len(template) - len(same)
        return Notice(words[first][1], words[last - 1][2], name, saved, len(other), len(same), missing)


class LicenseScanner:
    """Finds the notices of a text, in order and without overlaps."""

    def __init__(self, notices: dict[str, list[str]], full_texts: dict[str, str]):
        self.notices = Templates(notices, named=True)
        self.full = Templates({name: [text] for name, text in full_texts.items()}, named=False)
        self.mention, self.opening = re.compile(MENTION), re.compile(OPENING)

    def scan(self, text: str) -> list[Notice]:
        found = []
        for place in self.opening.finditer(text):
            found.append((place.start(), self.full, place.start(), place.start() + self.full.longest * 3 // 2))
        for place in self.mention.finditer(text):
            found.append((place.start(), self.notices, max(0, place.start() - AROUND), place.end() + AROUND))
        out: list[Notice] = []
        for place, templates, start, end in sorted(found, key=lambda x: x[0]):
            if out and place < out[-1].end:
                continue
            start = max(start, out[-1].end) if out else start
            notice = templates.find(text[start:end])
            if notice:
                out.append(notice._replace(start=start + notice.start, end=start + notice.end))
        return out


def _scan(
    batches: Iterator[pa.RecordBatch], notices: dict[str, list[str]], full_texts: dict[str, str]
) -> Iterator[pa.RecordBatch]:
    scanner = LicenseScanner(notices, full_texts)
    names = ["doc_id", "line", "license", "saved", "different_words", "notice"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.string()]
    for batch in batches:
        rows = []
        for k, text in enumerate(batch.column(1).to_pylist()):
            line, seen = 0, 0
            for x in scanner.scan(text):
                line, seen = line + text.count("\n", seen, x.start), x.start
                rows.append((k, line, x.license, x.saved, x.different, text[x.start : x.end]))
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
        arrays[0] = batch.column(0).take(arrays[0])
        yield pa.RecordBatch.from_arrays(arrays, names)


def license_notices(
    documents: DataFrame,
    notices: dict[str, list[str]] = NOTICES,
    full_texts: dict[str, str] = FULL_TEXTS,
) -> DataFrame:
    """One row per notice: ``doc_id``, ``line`` (from 0), ``license``, ``saved``, ``different_words``, ``notice``.

    ``notice`` is the exact text found, which may begin inside a line and run over several. Null texts and texts
    without a notice have no rows; rows with repeated ids are scanned one by one; other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    likely = documents.select("doc_id", "text").where(F.col("text").rlike(f"{MENTION}|{OPENING}"))
    return likely.mapInArrow(
        lambda it: _scan(it, notices, full_texts),
        f"doc_id {kind}, line long, license string, saved double, different_words long, notice string",
    )
