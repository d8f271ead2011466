"""Build a skip-chain CRF graph over the tokens of a document that could be personal data (PII).

Common words are always labelled ``outside``, so they only serve as features of their neighbours. The graph has nodes
for the remaining tokens: those with a digit or an at sign, and capitalised words, unless they are capitalised only
because they start a sentence. Chain edges link adjacent nodes. Skip edges link repeated or similar nodes, including an
e-mail address and the words it contains. Cues such as titles and greetings are features, not label constraints.
"""

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np

from spendlens.llm.personal_patterns import KINDS, Match, extract_digits, matches
from spendlens.llm.skip_chain import Graph, Weights

OUTSIDE = "outside"
LABELS = (OUTSIDE, *KINDS, "secret", "name")
CHAIN, REPEATED, SIMILAR, SPELLED_OUT = range(4)

_NUM_FEATURES = 2**14
_MIN_SKIP_CHARS = 5
_LOCAL_NUMBER_DIGITS = 7
_TOKEN = re.compile(r"\+?\w(?:[\w.%+@-]*\w)?")
_DIGIT_OR_AT_SIGN = re.compile(r"[0-9@]")
_NUMBER = re.compile(r"[0-9.+-]+")
_LETTERS = re.compile(r"[^\W\d_]{3,}")
_SENTENCE_END = re.compile(r"[.!?\n]")
_WITHIN_SENTENCE = re.compile(r"(?:(?<=[^.!?\s]) |,\s)\W{0,3}([^\W\d_a-z\xdf-\xff])")
# Cues that precede a name, verbs that follow one, and generic addressees that are not names.
_TITLES = frozenset("Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Sr Sra".split())
_NAME_CUES = {
    **dict.fromkeys(map(str.lower, _TITLES), "title"),
    **dict.fromkeys(
        "bonjour dear hallo hello hi hola liebe lieber".split(), "greeting"
    ),
    **dict.fromkeys(
        "cheers cordialement regards saludos sincerely thanks".split(), "farewell"
    ),
    **dict.fromkeys(
        ["i am", "m appelle", "me llamo", "heiße", "name", "name is", "name ist"],
        "introduction",
    ),
    **dict.fromkeys(["posted by", "signed", "signed by", "written by"], "credit"),
}
_SPEECH_VERBS = frozenset(
    "added asked dijo dit replied sagte said says told wrote".split()
)
_ROLES = frozenset(
    """admin all client colleague colleagues contact customer customers everyone friend friends info madam member office
    reader readers sales service sir support team user world""".split()
)
# Suffixes of the words that precede a secret, and words that suggest a phone number.
_SECRET_CUES = ("key", "passwd", "password", "secret", "token")
_PHONE_CUES = ("call", "fax", "mobile", "phone", "tel")
# Entity labels allowed for each token family.
_LABELS_BY_FAMILY = {
    "address": ["email"],
    "quad": ["ip", "phone"],
    "short number": ["card", "phone"],
    "number": ["card", "phone", "secret"],
    "code": ["secret"],
    "word": ["name"],
}
# Prior weights by feature and label. They act as defaults for cases missing from the training sample.
_PRIOR = {
    ("bias", OUTSIDE): 1.0,
    ("family short number", OUTSIDE): 3.0,
    ("family word", "name"): 0.8,
    ("cue title", "name"): 6.0,
    ("cue introduction", "name"): 3.0,
    **{(f"cue {cue}", "name"): 2.0 for cue in ("greeting", "farewell", "credit")},
    ("speaks True", "name"): 2.0,
    ("opens True", OUTSIDE): 2.0,
    ("ordinary True", OUTSIDE): 5.0,
    ("unchecked card", "card"): 5.0,
    **{(f"after {cue}", "phone"): 3.0 for cue in _PHONE_CUES},
}
_PRIOR_AGREEMENT = {CHAIN: 1.5, REPEATED: 6.0, SIMILAR: 4.0}
_PRIOR_NAME_IN_ADDRESS = 4.0


def build_prior_weights() -> Weights:
    unary = np.zeros((_NUM_FEATURES, len(LABELS)))
    for (feature, label), weight in _PRIOR.items():
        unary[_feature_id(feature), LABELS.index(label)] = weight
    agreement = [weight * np.eye(len(LABELS)) for weight in _PRIOR_AGREEMENT.values()]
    email_name_weights = _PRIOR_NAME_IN_ADDRESS * np.outer(
        _label_mask("email"), _label_mask("name")
    )
    return Weights(
        unary, np.array([*agreement, email_name_weights + email_name_weights.T])
    )


def may_have_mentions(text: str) -> bool:
    if _DIGIT_OR_AT_SIGN.search(text) or any(title in text for title in _TITLES):
        return True
    return any(match[1].isupper() for match in _WITHIN_SENTENCE.finditer(text))


class Mentions:
    """Candidate PII in one text: its pattern ``matches`` and its graph ``nodes``, stored as token indices."""

    def __init__(self, text: str):
        self._text = text
        self._starts = [match.start() for match in _TOKEN.finditer(text)]
        self._words = _TOKEN.findall(text)
        self._ends = [
            start + len(word) for start, word in zip(self._starts, self._words)
        ]
        self.matches = list(matches(text))
        self._matched, self._unchecked = (
            self._covered_by(valid) for valid in (True, False)
        )
        self._capitalised = {
            idx
            for idx, word in enumerate(self._words)
            if word[0].isupper() and _get_token_family(word) == "word"
        }
        self._in_addresses = {
            part.casefold(): idx
            for idx, kind in self._matched.items()
            if kind == "email"
            for part in _LETTERS.findall(self._words[idx].partition("@")[0])
        }
        candidate_names = {
            self._words[idx].casefold()
            for idx in self._capitalised
            if self._may_be_name(idx)
        }
        self.nodes = sorted(
            {
                idx
                for idx in self._capitalised
                if self._words[idx].casefold() in candidate_names
            }
            | {
                idx
                for idx, word in enumerate(self._words)
                if not word.isalpha() and _DIGIT_OR_AT_SIGN.search(word)
            }
        )
        self._certain = (
            dict.fromkeys(filter(self._is_assigned_secret, self.nodes), "secret")
            | self._matched
        )

    def graph(self, for_training: bool = False) -> Graph:
        """Build the CRF graph, with labels fixed for valid pattern matches and secret assignments.

        For training, a word after a title is labelled ``name``. Other tokens are labelled ``outside``, except for
        matches that fail validation, tokens linked to an entity, and capitalised words that never appear in lower case
        in the document. Those are left unlabelled.
        """
        edges = np.array(list(self._edges()), np.int64).reshape(-1, 3)
        allowed_mask = np.array(
            [
                _label_mask(
                    OUTSIDE, *_LABELS_BY_FAMILY[_get_token_family(self._words[idx])]
                )
                for idx in self.nodes
            ]
        )
        after_title = [
            idx
            for idx in self._capitalised
            if for_training and self._cue(idx) == "title"
        ]
        labels = dict.fromkeys(after_title, "name") | self._certain
        observed_mask = np.array(
            [_label_mask(labels.get(idx, OUTSIDE)) for idx in self.nodes]
        )
        is_known = ~observed_mask[:, 0]
        if for_training:
            proper_nouns = {
                idx for idx in self._capitalised if not self._is_ordinary(idx)
            }
            is_ambiguous = np.array(
                [idx in self._unchecked or idx in proper_nouns for idx in self.nodes]
            )
            is_ambiguous[edges[is_known[edges[:, :2]].any(axis=1), :2]] = True
            is_known |= ~is_ambiguous
        features = np.array(
            [
                [_feature_id(feature) for feature in self._features(idx)]
                for idx in self.nodes
            ]
        )
        return Graph(
            features,
            edges,
            allowed_mask | observed_mask,
            np.where(is_known[:, None], observed_mask, allowed_mask),
        )

    def added_spans(self, labels: np.ndarray) -> list[tuple[str, int, int]]:
        """Merge adjacent nodes with the same entity label into (kind, start, end) spans, excluding valid matches."""
        spans, previous = [], None
        for idx, label in zip(self.nodes, labels):
            if label and idx not in self._matched:
                start = (
                    spans.pop()[1]
                    if previous == (idx - 1, label) and self._is_adjacent(idx)
                    else self._starts[idx]
                )
                spans.append((LABELS[label], start, self._ends[idx]))
                previous = (idx, label)
        return spans

    def _covered_by(self, valid: bool) -> dict[int, str]:
        def get_token_range(match: Match) -> range:
            return range(
                bisect_right(self._ends, match.start),
                bisect_left(self._starts, match.end),
            )

        return {
            idx: match.kind
            for match in reversed(self.matches)
            if match.valid == valid
            for idx in get_token_range(match)
        }

    def _gap(self, idx: int) -> str:
        return (
            self._text[self._ends[idx - 1] : self._starts[idx]]
            if 0 < idx < len(self._words)
            else ""
        )

    def _is_adjacent(self, idx: int) -> bool:
        return self._gap(idx) in (" ", " (", ") ")

    def _cue(self, idx: int) -> str | None:
        """Return the type of name cue in the two preceding words, if any. Only a title may end with a full stop."""
        preceding_words = [word.lower() for word in self._words[max(idx - 2, 0) : idx]]
        cue = _NAME_CUES.get(" ".join(preceding_words)) or _NAME_CUES.get(
            "".join(preceding_words[-1:])
        )
        return (
            cue
            if self._gap(idx).strip()
            in (("", ".") if cue == "title" else ("", ",", ":"))
            else None
        )

    def _opens_sentence(self, idx: int) -> bool:
        return (
            idx == 0
            or bool(_SENTENCE_END.search(self._gap(idx)))
            and self._cue(idx) is None
        )

    def _is_continued(self, idx: int) -> bool:
        return idx + 1 in self._capitalised and self._is_adjacent(idx + 1)

    def _may_be_name(self, idx: int) -> bool:
        starts_full_name = self._is_continued(idx) and self._cue(idx + 1) is None
        return (
            starts_full_name
            or not self._opens_sentence(idx)
            or self._words[idx].casefold() in self._in_addresses
        )

    def _is_ordinary(self, idx: int) -> bool:
        lowered = self._words[idx].lower()
        return (
            lowered in _ROLES
            or lowered in self._vocabulary
            or self._cue(idx + 1) is not None
        )

    @cached_property
    def _vocabulary(self) -> set[str]:
        return set(self._words)

    def _is_assigned_secret(self, idx: int) -> bool:
        is_assigned = (
            "=" in self._gap(idx) or ":" in self._gap(idx)
        ) and idx not in self._capitalised
        return (
            is_assigned
            and len(self._words[idx]) >= 8
            and self._words[idx - 1].lower().endswith(_SECRET_CUES)
        )

    def _features(self, idx: int) -> list[str]:
        word = self._words[idx]
        family = _get_token_family(self._words[idx])
        if family == "word":
            # First and last names share the context before and after the full name.
            cue_idx = idx - (
                idx - 1 in self._capitalised
                and self._is_adjacent(idx)
                and not self._cue(idx)
            )
            verb_idx = idx + 1 + self._is_continued(idx)
            return [
                "bias",
                "family word",
                f"word {word.casefold()}",
                f"cue {self._cue(cue_idx)}",
                f"speaks {not _SPEECH_VERBS.isdisjoint(self._words[verb_idx : verb_idx + 1])}",
                f"opens {self._opens_sentence(idx)}",
                f"ordinary {self._is_ordinary(idx)}",
            ]
        return [
            "bias",
            f"family {family}",
            f"size {family} {min(len(word) // 3, 10)}",
            f"unchecked {self._unchecked.get(idx)}",
            f"after {self._words[idx - 1].lower() if idx else ''}",
            f"gap {self._gap(idx)}",
            f"before {''.join(self._words[idx + 1 : idx + 2]).lower()}",
        ]

    def _edges(self) -> Iterator[tuple[int, int, int]]:
        """Yield chain and skip edges.

        Skip edges link each mention to the previous similar one and to the one with the strongest evidence, so the
        number of edges grows linearly.
        """
        nodes_by_key = defaultdict(list)
        node_by_token = {idx: node for node, idx in enumerate(self.nodes)}
        for node, idx in enumerate(self.nodes):
            if node and self.nodes[node - 1] == idx - 1 and self._is_adjacent(idx):
                yield node - 1, node, CHAIN
            word = self._words[idx]
            if _get_token_family(word) == "number":
                nodes_by_key[extract_digits(word)[-_LOCAL_NUMBER_DIGITS:]].append(node)
            elif len(word) >= _MIN_SKIP_CHARS or word.isalpha():
                nodes_by_key[word.casefold()].append(node)
        for match_key, nodes in nodes_by_key.items():
            hub_candidates = (
                node
                for node in nodes
                if self.nodes[node] in self._certain or self._cue(self.nodes[node])
            )
            hub = next(hub_candidates, nodes[0])
            if (
                email_node := node_by_token.get(self._in_addresses.get(match_key), hub)
            ) != hub:
                yield min(hub, email_node), max(hub, email_node), SPELLED_OUT
            hub_edges = (
                (min(hub, node), max(hub, node)) for node in nodes if node != hub
            )
            for earlier, later in sorted({*pairwise(nodes), *hub_edges}):
                is_exact_match = (
                    self._words[self.nodes[earlier]] == self._words[self.nodes[later]]
                )
                yield earlier, later, REPEATED if is_exact_match else SIMILAR


def _get_token_family(word: str) -> str:
    if "@" in word:
        return "address"
    if not _NUMBER.fullmatch(word):
        return "code" if _DIGIT_OR_AT_SIGN.search(word) else "word"
    if word.count(".") == 3:
        return "quad"
    return (
        "number"
        if len(extract_digits(word)) >= _LOCAL_NUMBER_DIGITS
        else "short number"
    )


def _label_mask(*labels: str) -> list[bool]:
    return [label in labels for label in LABELS]


def _feature_id(feature: str) -> int:
    return zlib.crc32(feature.encode()) % _NUM_FEATURES
