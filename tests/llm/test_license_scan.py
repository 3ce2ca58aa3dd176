import re

from rxtrends.llm import queries
from rxtrends.llm.license_scan import scan_licenses
from tests.llm import samples

# The copyright holders in these notices are fictional.
BSD = """/* Copyright (c) 2001 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice in the documentation.
"""
NO_ENDORSEMENT_CLAUSE = """ * 3. The name of the author may not be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
ADVERTISING_CLAUSE = (
    " * All advertising materials mentioning features or use of this software say so.\n"
)
MIT = """# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included.
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL = """This program is free software; you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation; either version 2 of the
License, or (at your option) any later version."""

LICENSE_CASES = {
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + NO_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD + ADVERTISING_CLAUSE + NO_ENDORSEMENT_CLAUSE: (["BSD-4-Clause"], "permissive"),
    NO_ENDORSEMENT_CLAUSE + BSD: (["BSD-2-Clause"], "permissive"),
    BSD.replace(" * 2.", " * This licence ends at noon.\n"): (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    MIT: (["MIT"], "permissive"),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    "LICENCED UNDER THE GPLv3": (["GPL-3.0"], "copyleft"),
    "// SPDX-License-Identifier: LGPL-2.1-or-later": (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 licence.": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0. Hello! Released under the MIT License. "
    * 2: (
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    samples.prose(1, 50_000)
    + "\nLicensed under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "© 2020 Example Ltd. All rights reserved. Licensed under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "# All rights\n# reserved": (["All-Rights-Reserved"], "proprietary"),
    "This is not released under the MIT License.": ([], None),
    "The MIT License is short, unlike my driving licence.": ([], None),
}


def test_identifies_licenses_by_sentence_sequence(spark):
    docs = samples.documents(spark, list(enumerate(LICENSE_CASES)))
    results = scan_licenses(docs).orderBy("doc_id").collect()
    assert [(row.licenses, row.license_category) for row in results] == list(
        LICENSE_CASES.values()
    )
    assert results[5].sentence_ids == ["mit-permission", "mit-notice", "as-is"]
    assert results[-1].sentence_ids == ["unknown"]


def test_detects_corpus_licenses_without_shuffle(spark, small_dir, documents):
    notice_by_license = {
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "All-Rights-Reserved": "All rights reserved.",
    }
    licenses_df = queries.document_licenses(spark, small_dir)
    assert "Exchange" not in samples.get_executed_plan(licenses_df)
    for row in licenses_df.join(documents, "doc_id").collect():
        expected = {
            name for name, notice in notice_by_license.items() if notice in row.text
        }
        assert expected <= set(row.licenses.split(","))
        assert not row.licenses or re.search("(?i)under|reserved", row.text)


def test_handles_edge_cases_and_empty_input(odd_docs):
    licenses_df = scan_licenses(odd_docs).select(
        "sentence_ids", "licenses", "license_category"
    )
    assert licenses_df.collect() == [([], [], None)] * len(
        samples.make_edge_case_rows()
    )
    assert scan_licenses(odd_docs.limit(0)).collect() == []
