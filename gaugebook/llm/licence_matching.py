"""Split texts into paragraphs and match them against licence family templates."""

import re
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugebook.llm.arrays import offsets_to_row_ids
from gaugebook.llm.licence_templates import LicenceFamily
from gaugebook.llm.words import ALPHANUMERIC_TABLE

# Whitespace and comment delimiter characters.
_MARGIN_CHARS = " \t\r\v\f#*/-=>"

_CLAUSE_END = re.compile(r"[;!?]|\.(?!\S)|\bbut\b", re.IGNORECASE)

# Both patterns match normalised text, where "isn't" is two words. Negation scope is eight words.
_NEGATION_PATTERN = re.compile(
    r"\b(?:not|never|no longer|neither|nor|\w+n t) (?:\S+ ){0,8}$"
)
_CONNECTOR_PATTERN = re.compile(r"(?:(?:and|or|the) )*")


class ParagraphCandidate(NamedTuple):
    """Normalised paragraph text that mentions at most one licence `family`.

    `leads` holds the word immediately preceding each mention of that family.
    """

    text: str
    family: str | None = None
    leads: frozenset[str] = frozenset()


class _Mention(NamedTuple):
    before: str
    name: str
    family: str | None


class TemplateMatcher:
    """Finds licence family mentions and scores a paragraph's similarity to the templates."""

    def __init__(self, families: Mapping[str, LicenceFamily]) -> None:
        self._family_of = {
            normalised(name): family
            for family in families
            for name in families[family].names
        }
        longest_first = sorted(self._family_of, key=len, reverse=True)
        self._names = re.compile(rf"(?<!\S)({'|'.join(longest_first) or '(?!)'})")
        self._templates = {
            name: [
                (_word_bigrams(text), self.readings(text)[0].leads)
                for text in family.templates
            ]
            for name, family in families.items()
        }

    def readings(self, paragraph: str) -> list[ParagraphCandidate]:
        """Return one candidate per family with a non-negated mention, or else the whole paragraph.

        Each candidate omits the other families' names, so a dual licence becomes two simple grants.
        """
        mentions = self._mentions(paragraph)
        candidates = []
        for family in dict.fromkeys(
            mention.family for mention in mentions if mention.family
        ):
            text, preceding_words = "", set()
            for mention in mentions:
                text += mention.before
                if mention.family == family:
                    preceding_words.update(text.rsplit(maxsplit=1)[-1:])
                    text += mention.name
            candidates.append(
                ParagraphCandidate(text, family, frozenset(preceding_words))
            )
        return candidates or [ParagraphCandidate(normalised(paragraph))]

    def similarity(self, candidate: ParagraphCandidate, family: str) -> float:
        """Return the highest fraction of any family template's word bigrams found in the candidate.

        A template that mentions the family is considered only if the candidate mentions it after
        the same preceding word.
        """
        bigrams = _word_bigrams(candidate.text)
        preceding_words = candidate.leads if candidate.family == family else ()
        containment_scores = (
            len(bigrams & template_bigrams) / len(template_bigrams)
            for template_bigrams, required_words in self._templates[family]
            if template_bigrams and required_words.issubset(preceding_words)
        )
        return max(containment_scores, default=0.0)

    def _mentions(self, paragraph: str) -> list[_Mention]:
        """Return each licence name with its preceding text, excluding list connectors.

        Negated mentions have no family.
        """
        mentions = []
        for clause in map(normalised, _CLAUSE_END.split(paragraph)):
            *parts, trailing_text = self._names.split(clause)
            negation = None
            for i, (prefix, name) in enumerate(zip(parts[::2], parts[1::2])):
                if i and _CONNECTOR_PATTERN.fullmatch(prefix):
                    prefix = ""
                elif negation := _NEGATION_PATTERN.search(prefix):
                    prefix = prefix[: negation.start()]
                mentions.append(
                    _Mention(prefix, name, None if negation else self._family_of[name])
                )
            mentions.append(_Mention(trailing_text, "", None))
        return mentions


def split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all paragraphs, with each one's source text index and first line number in that text.

    A paragraph ends at a blank line or after a line that ends a sentence. Other lines are treated
    as wrapped and joined.
    """
    line_lists = pc.split_pattern(texts, "\n")
    offsets = line_lists.offsets.to_numpy()
    lines = pc.ascii_rtrim(line_lists.values, _MARGIN_CHARS)
    non_empty = pc.binary_length(lines).to_numpy() > 0
    is_continued = non_empty.copy()
    for terminator in ".!?":
        is_continued &= ~pc.ends_with(lines, terminator).to_numpy(zero_copy_only=False)
    is_continued[offsets[1:] - 1] = False
    is_start = ~np.roll(is_continued, 1)[non_empty]
    first_lines = np.flatnonzero(non_empty)[is_start]
    grouped = pa.ListArray.from_arrays(
        [*np.flatnonzero(is_start), len(is_start)], lines.filter(non_empty)
    )
    row_ids = offsets_to_row_ids(offsets)[first_lines]
    return (
        pc.binary_join(grouped, pa.scalar(" ", lines.type)),
        row_ids,
        first_lines - offsets[row_ids],
    )


def normalised(text: str) -> str:
    """Return the words of `text` with A-Z lowercased, each followed by a single space."""
    return b"".join(
        word + b" " for word in text.encode().translate(ALPHANUMERIC_TABLE).split()
    ).decode()


def _word_bigrams(text: str) -> set[tuple[bytes, bytes]]:
    return set(pairwise(text.encode().translate(ALPHANUMERIC_TABLE).split()))
