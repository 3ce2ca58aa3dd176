"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from rxtrends.llm import queries
from rxtrends.llm.secret_models import fit_randomness_model, generate_training_samples
from rxtrends.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm import samples

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(documents):
    return fit_randomness_model(generate_training_samples(documents))


def test_rule_based_spans_match_reference_regexes_on_fuzzed_texts(spark, model):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "ab",
    ]
    fragments += ["AKIA", "Q7ZX0PLM", "0123456789ab", "abcdef", "token=token: abcdefgh"]
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(300)]
    rows += [
        (300, "AKIA" + "Q7" * 8),
        (301, "é token=abcdef" * 20_000),
        *samples.make_edge_case_rows(),
    ]
    scanned_rows = scan_secrets(samples.documents(spark, rows), model).collect()
    assert len(scanned_rows) == len(rows)
    for row in scanned_rows:
        assert [
            tuple(span) for span in row.spans if span.kind != "random"
        ] == reference_spans(row.text)


def test_query_hashes_rule_based_spans_and_does_not_flag_plain_words(
    spark, small_dir, documents
):
    secrets_df = queries.document_secrets(spark, small_dir)
    assert not re.search("Python|Arrow|Exchange", samples.get_executed_plan(secrets_df))
    for row in secrets_df.join(documents, "doc_id").collect():
        expected = reference_spans(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(expected)
        for start, end in re.findall(r"random:(\d+):(\d+)", row.spans):
            assert not row.text[int(start) : int(end)].isalpha()


def test_distinguishes_unseen_keys_from_unseen_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = ["".join(rng.choices(alphabets[n % 2], k=28 + n % 20)) for n in range(200)]
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "maximum_number_of_retries_allowed",
        "DEFAULT_SOCKET_TIMEOUT_MILLISECONDS",
        "org/articles/2021/how-to-bake-bread",
        "getElementsByTagNameAndNamespace",
        "Donaudampfschifffahrtsgesellschaft",
        "31415926535897932384626433832795",
        "-" * 60,
        "=" * 60,
        "_" * 60,
        "z" * 40,
        "X" * 40,
    ]
    scanned_rows = scan_secrets(
        samples.documents(spark, list(enumerate(keys + non_secrets))), model
    ).collect()
    flagged = {
        row.text
        for row in scanned_rows
        if any(span.kind == "random" for span in row.spans)
    }
    assert flagged & set(non_secrets) == set()
    assert len(flagged) >= 0.97 * len(keys)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(
    spark, odd_docs, model
):
    key = "0f3a9c" * 6
    text = f'\ufeff😀 token = "{key}"\ufeff é AKIA{"Q7" * 8}\ufeff and {key}'
    redacted_df = redact_secrets(samples.documents(spark, [(1, text), (2, key)]), model)
    assert sorted(redacted_df.select("doc_id", "text").collect()) == [
        (1, '\ufeff😀 [SECRET]"\ufeff é [SECRET]\ufeff and [SECRET]'),
        (2, "[SECRET]"),
    ]
    assert samples.collect_multiset(
        redact_secrets(odd_docs, model)
    ) == samples.collect_multiset(odd_docs)


def test_handles_empty_input_and_single_class_training_set(odd_docs):
    empty_df = odd_docs.limit(0)
    assert (
        scan_secrets(
            empty_df, fit_randomness_model(generate_training_samples(empty_df))
        ).collect()
        == []
    )
    single_class_df = generate_training_samples(odd_docs).filter(~col("is_random"))
    assert set(fit_randomness_model(single_class_df).log_ratios) == {0}
