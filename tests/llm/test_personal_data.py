"""Tests for PII patterns against reference regexes, CRF inference against enumeration, and the spans the CRF adds.

All names, addresses, numbers and secrets in this file are synthetic test data.
"""

import re
from itertools import product
from random import Random

import numpy as np
import pytest

from spendlens.llm import skip_chain
from spendlens.llm.personal_data import find_spans, redact_spans, train
from spendlens.llm.personal_mentions import CHAIN, Mentions, build_prior_weights
from spendlens.llm.personal_patterns import matches
from tests.factories import values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(text):
    reversed_digits = extract_digits(text)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(extract_digits(str(2 * digit))) for digit in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def masked(texts, weights):
    spans_df = find_spans(documents(enumerate(texts)), weights)
    return [
        text
        for _, text in values(spans_df.select("doc_id", redact_spans().alias("masked")))
    ]


def test_pattern_matches_agree_with_reference_detectors():
    rng, seen_kinds = Random(0), set()
    fragments = [
        "1",
        "25",
        "256",
        "0",
        "4242",
        "4242 ",
        "7.",
        "1.2.",
        ".",
        "-",
        " ",
        "+",
        "+1",
        "(",
        ") ",
    ]
    fragments += ["a", "@b.c", "_", "é"]
    for _ in range(4000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 25)))
        expected = [
            (kind, *match.span(), True)
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert [match for match in matches(text) if match.valid] == expected
        seen_kinds |= {kind for kind, *_ in expected}
    assert seen_kinds == REFERENCE_DETECTORS.keys()


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([], 1e-3), ([(0, 3, 1)], 0.02)], ids=["chain", "loop"]
)
def test_marginals_match_exact_enumeration(skips, tolerance):
    rng = np.random.default_rng(0)
    edges = [(0, 1, 0), (1, 2, 0), (2, 3, 1), *skips]
    weights = skip_chain.Weights(
        rng.normal(size=(4, 3)), rng.normal(scale=0.5, size=(2, 3, 3))
    )
    allowed_labels = np.arange(12).reshape(4, 3) != 4
    node_mass = np.zeros((4, 3))
    pairwise_mass = np.zeros((2, 3, 3))
    for labels in product(*map(np.flatnonzero, allowed_labels)):
        pairwise_indices = [
            (kind, labels[src], labels[dst]) for src, dst, kind in edges
        ]
        mass = np.exp(
            weights.unary[range(4), labels].sum()
            + sum(weights.pairwise[index] for index in pairwise_indices)
        )
        node_mass[range(4), labels] += mass
        np.add.at(pairwise_mass, tuple(zip(*pairwise_indices)), mass)
    graph = skip_chain.Graph(
        np.arange(4)[:, None], np.array(edges), allowed_labels, allowed_labels
    )
    for actual, exact_mass in zip(
        skip_chain.compute_marginals(graph, weights, allowed_labels),
        (node_mass, pairwise_mass),
    ):
        assert actual == pytest.approx(exact_mass / node_mass[0].sum(), abs=tolerance)


def test_skip_edges_propagate_labels_to_distant_mentions():
    filler = generate_text(3000, "filler")
    suffix = "QUILL has 0107788 or k7f3a9q1zz, not b8e2c4r6yy."
    text = f'Dr. Ada Quill, +1 (555) 010-7788, token = "k7f3a9q1zz". {filler} {suffix}'
    redacted_prefix = f'Dr. [name], [phone], token = "[secret]". {filler}'
    weights = build_prior_weights()
    assert masked([text], weights) == [
        f"{redacted_prefix} [name] has [phone] or [secret], not b8e2c4r6yy."
    ]
    weights.pairwise[CHAIN + 1 :] = 0
    assert masked([text], weights) == [f"{redacted_prefix} {suffix}"]


def test_creates_nodes_for_all_words_of_long_names_and_later_mentions():
    # These names are synthetic test data.
    assert masked(["Dr Ana Maria Garcia Lopez wrote."], build_prior_weights()) == [
        "Dr [name] wrote."
    ]
    assert Mentions("Dr Ana Maria Garcia Lopez Vega wrote. Ask Vega.").nodes == [
        1,
        2,
        3,
        4,
        5,
        7,
        8,
    ]
    assert len(Mentions("Dr " * 50_000).nodes) == 50_000


def test_training_on_pattern_labels_generalises_to_held_out_texts():
    rng = Random(0)

    def generate_digits(length):
        return "".join(rng.choices("123456789", k=length))

    corpus = [
        (
            n,
            f"whatsapp +{generate_digits(11)} today, order {generate_digits(11)} sent, release 2.{n}",
        )
        for n in range(150)
    ]
    held_out = [
        f"whatsapp {generate_digits(11)} today, order 12345678912 sent, release 3.1"
        for _ in range(20)
    ]
    assert masked(held_out, build_prior_weights()) == held_out
    weights = train(documents(corpus + EDGE_CASE_ROWS), sample_docs=100)
    assert set(masked(held_out, weights)) == {
        "whatsapp [phone] today, order 12345678912 sent, release 3.1"
    }


def test_preserves_overlapping_pattern_spans_alongside_inferred_spans():
    text = "\U0001f600 10.0.0.1@mail.example 4242 4242 4242 4242, mistyped 4242 4242 4242 4241."
    (spans,) = values(
        find_spans(documents([(1, text)]), build_prior_weights()), "spans"
    )
    assert [tuple(span.values()) for span in spans] == [
        ("email", 2, 23, True),
        ("ip", 2, 10, True),
        ("card", 24, 43, True),
        ("card", 54, 73, False),
    ]
    assert masked([text], build_prior_weights()) == [
        "\U0001f600 [email] [card], mistyped [card]."
    ]


def test_edge_case_and_very_long_texts_are_unchanged():
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "9" * 200_000 + ".1.1.1",
        "a" * 200_000 + "@",
        "1 " * 20_000,
        "Dr",
        "@",
    ]
    assert masked(texts, build_prior_weights()) == texts


def test_infers_names_from_context_and_email_addresses_but_not_greetings_alone():
    expected = {
        "My name is Ada Quill. Write to ada.quill@mail.example. Quill will answer.": (
            "My name is [name]. Write to [email]. [name] will answer."
        ),
        "Quill will answer at quill7@mail.example in New York.": "[name] will answer at [email] in New York.",
        "Dear Customer, ask Customer Support: support@mail.example": "Dear Customer, ask Customer Support: [email]",
        "Dear Émile,\nAsk Vega. Regards,\nIna Vega": "Dear [name],\nAsk [name]. Regards,\n[name]",
    }
    assert masked(list(expected), build_prior_weights()) == list(expected.values())


def test_detects_injected_names_with_high_precision_and_recall(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rng = Random(0)
    positive_templates = [
        "Dr. {first} {last} called. {last} was late.",
        "Please reach {first} {last} at {mailbox}@mail.example.",
        "My name is {first} {last}.",
        "Dear {first}, welcome.",
        "{first} {last} said no.",
        "Regards,\n{first} {last}",
        "We met {first} {last} there.",
    ]
    negative_templates = [
        "Dear Customer, welcome.",
        "We flew to {first} in March.",
        "The {first} {last} Act was passed.",
    ]
    rows, expected = [], set()
    for doc_id, text in values(docs_df.dropna(subset="text"), "doc_id", "text"):
        first, last = generate_text(2, doc_id).title().split()
        template = rng.choice(positive_templates + negative_templates)
        rows.append(
            (
                doc_id,
                f"{text}\n{template.format(first=first, last=last, mailbox=f'{first}.{last}'.lower())}",
            )
        )
        expected |= {
            (doc_id, match.start())
            for match in re.finditer(f"{first}|{last}", rows[-1][1])
            if template in positive_templates
        }
    predicted = {
        (doc_id, span["start"] + word.start())
        for doc_id, text, spans in values(
            find_spans(documents(rows), train(docs_df)), "doc_id", "text", "spans"
        )
        for span in spans
        for word in re.finditer(
            r"\w+", text[span["start"] : span["end"]] * (span["kind"] == "name")
        )
    }
    precision, recall = (
        len(predicted & expected) / len(positions)
        for positions in (predicted, expected)
    )
    print(f"precision {precision:.3f}, recall {recall:.3f} on {len(expected)} words")
    assert precision >= 0.95 and recall >= 0.8
