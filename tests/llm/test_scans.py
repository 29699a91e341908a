"""Secrets and licenses, against plain regular expressions and on edited notices. All secrets are made up."""

from __future__ import annotations

import random
import re

from staffwise.llm.automaton import compile_rules
from staffwise.llm.licenses import LicenseFinder, find_licenses
from staffwise.llm.secrets import RULES, Scanner, find_secrets, mask_secrets

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def expected_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def test_one_pass_scan_equals_regular_expressions():
    starts = compile_rules([r.lead + r.body for r in RULES], backwards=True, anywhere=True)
    scanner = Scanner(RULES, starts, [(compile_rules([r.lead]) if r.lead else None, compile_rules([r.body])) for r in RULES])
    parts = ["password", "passwd", "secret", "Token", "api", "_", "key", "apikey", ":", "=", " ", '"', "'", "AKIA", "A9Z", "0123456789ab", "abcdef", "é", "x", "QWERTY12"]
    choose = random.Random(1)
    for _ in range(5000):
        text = "".join(choose.choice(parts) for _ in range(choose.randint(0, 25)))
        got = [(s["kind"], s["start"], s["end"]) for s in scanner.spans(text.encode()) if s["kind"] in ("assign", "access", "hex")]
        assert got == expected_spans(text), text


def test_secrets_of_odd_rows(spark):
    rows = [(1, "é token=abcdef1 end", "x"), (2, None, None), (3, "", "x"), (1, "é token=abcdef1 end", "x"), (None, "b" * 300_000 + " AKIA" + "Z9" * 8, "x")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, spans STRING")
    found = sorted(((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in find_secrets(docs).collect()))
    assert found == [(0, [("hex", 0, 300_000), ("access", 300_001, 300_021)]), (1, [("assign", 2, 15)]), (1, [("assign", 2, 15)]), (2, []), (3, [])]
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert [r.text for r in masked.where("doc_id IS NOT NULL").orderBy("doc_id").collect()] == ["é [secret] end"] * 2 + [None, ""]
    assert find_secrets(docs.limit(0)).count() == 0


def test_private_keys_are_masked_whole(spark):
    # Made-up keys: random characters between the usual lines.
    choose = random.Random(2)
    lines = ["".join(choose.choice("ABCxyz019+/") for _ in range(64)) for _ in range(5)] + ["Qx9/a+=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    encrypted = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789ABCDEF", ""]
    keys = [gap.join([begin, *lines, end]) for gap in ("\n", "\r\n", " ", "\\n")] + ["\n".join([begin, *encrypted, *lines, end]), "\n".join([begin, *lines])]
    texts = [f"é before {k}{after}" for k in keys for after in ("", "\n\n(after)")] + [f"A file with {begin} (see above) holds a key."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    masked = [r.text for r in mask_secrets(docs).orderBy("doc_id").collect()]
    assert masked == ["é before [secret]", "é before [secret]\n\n(after)"] * len(keys) + ["A file with [secret] (see above) holds a key."]


def test_license_phrases_and_near_notices():
    found = LicenseFinder()("Ünder the MIT-License.\nLicensed under the Apache Licence, Versoin 2.0. mit license".encode())
    assert found["n_words"] == 14
    assert found["phrases"] == [{"label": "mit", "word": 2}, {"label": "mit", "word": 12}]
    assert [(n["label"], n["first_word"], n["last_word"], n["errors"]) for n in found["notices"]] == [("apache", 4, 11, 3)]
    assert LicenseFinder()(b"a license to the apache tribe under mit")["notices"] == []


def test_beginnings_of_notices_are_passed_over_quickly():
    whole = "permission is hereby granted free of charge to any person obtaining a copy"
    found = LicenseFinder()((f"{whole[:29]} " * 10_000 + whole).encode())["notices"]
    assert [(n["first_word"], n["errors"]) for n in found] == [(40_000, 0)]


def test_licenses_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "GENERAL Public License " * 20_000)], "doc_id BIGINT, text STRING")
    got = sorted((r.found.n_words, len(r.found.phrases)) for r in find_licenses(docs).collect())
    assert got == [(0, 0), (0, 0), (60_000, 20_000)]


def test_license_variants_are_told_apart():
    texts = {"Licensed under CC BY-SA 4.0.": "cc-by-sa", "licensed under CC-BY-ND 4.0": "cc-by-nd", "Licensed under CC BY-NC-SA 3.0": "cc-by-nc-sa", "licensed under cc by 4.0": "cc-by",
             "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives licence": "cc-by-nc-nd", "licensed under a creative comons attribution-sharealike": "cc-by-sa",
             "# SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: GPL-2.0-only": "gpl", "SPDX-License-Identifier: CC-BY-NC-4.0": "cc-by-nc", "SPDX-License-Identifier: Zlib": "other"}
    finder = LicenseFinder()
    assert {t: {n["label"] for n in finder(t.encode())["notices"]} for t in texts} == {t: {label} for t, label in texts.items()}


def test_a_key_without_its_end_takes_no_words(spark):
    # A made-up key that was cut off.
    text = "-----BEGIN PRIVATE KEY-----\n" + "A" * 64 + "\n" + "B" * 64 + "\nPlease keep it safe."
    docs = spark.createDataFrame([(1, text)], "doc_id BIGINT, text STRING")
    assert [s.end for s in find_secrets(docs).first().spans if s.kind == "private_key"] == [text.index("\nPlease")]
