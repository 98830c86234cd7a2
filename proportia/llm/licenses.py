"""Licence detection using ordered signature rules.

One Aho-Corasick pass finds the rules' keywords, and only the rules whose keyword occurs run their
regular expression. Overlapping detections are then resolved by priority and containment, so that
"GNU Lesser General Public License, version 3" is not also reported as the General Public License.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from proportia.llm.corpus import texts
from proportia.llm.license_rules import SIGNATURES
from proportia.llm.words import (
    WORD_TRANSLATION_TABLE,
    as_bytes,
    offsets,
    split_words,
    split_batches,
)

# Maps each rule kind to its (priority, confidence).
RULE_KINDS = {
    "tag": (6, 1.0),  # a machine-readable identifier
    "text": (5, 0.98),  # wording of the licence itself
    "link": (4, 0.95),  # the licence's URL
    "notice": (4, 0.95),  # a sentence that grants or withholds rights
    "variant": (3, 0.85),  # a name that extends another licence's name
    "base": (3, 0.9),
    "version": (2, 0.8),  # a name with a version
    "name": (1, 0.6),
    "hint": (0, 0.3),
}

_SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, detections array<struct<label: string, kind: string,"
    " rule_no: int, first_word: bigint, end_word: bigint, start: bigint, end: bigint,"
    " confidence: double, suppressed: boolean>>"
)


class LicenseRule(NamedTuple):
    """A whole-word regex `pattern` and a `keyword` that any matching text must contain."""

    label: str
    kind: str
    keyword: str
    pattern: str


def parse_rules(signatures: str = SIGNATURES) -> list[LicenseRule]:
    """Parse lines in the `license_rules` format into rules, preserving their order."""
    rules = []
    for line in filter(str.strip, signatures.splitlines()):
        label, kind, signature = line.split(None, 2)
        prefix, keyword, suffix = re.split("[<>]", signature)
        pattern = (prefix + keyword + suffix).replace("~", "(?:version |ver |v ?)?")
        pattern = pattern.replace(" ...", "(?: [^ ]+){0,8}?")
        rules.append(
            LicenseRule(label, kind, keyword, f"(?<![^ ])(?:{pattern})(?![^ ])")
        )
    return rules


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and all licence `detections`, in text order.

    A detection has its rule's `label`, `kind` and `rule_no`, its span in `words.split_words`
    (`first_word`, `end_word`) and in the original characters (`start`, `end`), both zero-based and
    end-exclusive, a `confidence`, and a `suppressed` flag. A null or empty text has no words and no
    detections. Rows are scanned independently, so null and duplicate ids pass through.
    """
    rules = parse_rules() if rules is None else rules
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(rules)
        for batch in split_batches(batches, 4 << 20):
            results = zip(*map(scanner.scan, as_bytes(batch["text"])), strict=True)
            yield pa.record_batch([batch["doc_id"], *results], schema=schema)

    return texts(docs).mapInArrow(scan_batches, _SCAN_SCHEMA)


class LicenseScanner:
    """Applies licence rules to one text at a time."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self.rules = rules
        self.keywords = ahocorasick.Automaton()
        rules_by_keyword = defaultdict(list)
        for rule_no, rule in enumerate(rules):
            rules_by_keyword[rule.keyword].append(rule_no)
        for keyword, rule_nos in rules_by_keyword.items():
            self.keywords.add_word(keyword, rule_nos)
        self.keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the licence detections for `text`."""
        words = split_words(text)
        normalized = b" ".join(words).decode()
        candidate_rules = {
            rule_no
            for _, rule_nos in self.keywords.iter(normalized)
            for rule_no in rule_nos
        }
        matches = [
            (n, m)
            for n in candidate_rules
            for m in re.finditer(self.rules[n].pattern, normalized)
        ]
        if not matches:
            return len(words), []

        padded = f" {text.translate(WORD_TRANSLATION_TABLE).decode()} "
        is_space = np.frombuffer(padded.encode("utf-32-le"), "<u4") == ord(" ")
        starts, ends = np.flatnonzero(np.diff(is_space)).reshape(-1, 2).T
        word_offsets = offsets(ends - starts + 1).tolist()
        spans = sorted(
            (
                bisect_right(word_offsets, match.start()) - 1,
                bisect_right(word_offsets, match.end()),
                rule_no,
            )
            for rule_no, match in matches
        )
        selected = self._prevailing(spans, len(words))
        detections = []
        for first_word, end_word, rule_no in spans:
            label, kind, _, _ = self.rules[rule_no]
            location = first_word, end_word, starts[first_word], ends[end_word - 1]
            suppressed = (first_word, end_word, rule_no) not in selected
            detections.append(
                (label, kind, rule_no, *location, RULE_KINDS[kind][1], suppressed)
            )
        return len(words), detections

    def _prevailing(
        self, spans: list[tuple[int, int, int]], n_words: int
    ) -> set[tuple]:
        """Resolve overlaps and return the spans that are not suppressed.

        A span is suppressed if it overlaps a selected span of higher priority, or is contained in
        one of equal priority.
        """
        by_priority = defaultdict(list)
        for span in sorted(spans, key=lambda s: (s[0], -s[1], s[2])):
            by_priority[RULE_KINDS[self.rules[span[2]].kind][0]].append(span)
        selected, covered = set(), np.zeros(n_words, bool)
        for priority in sorted(by_priority, reverse=True):
            covered_by_higher, max_end = covered.copy(), 0
            for first_word, end_word, rule_no in by_priority[priority]:
                if (
                    end_word > max_end
                    and not covered_by_higher[first_word:end_word].any()
                ):
                    selected.add((first_word, end_word, rule_no))
                    covered[first_word:end_word], max_end = True, end_word
        return selected
