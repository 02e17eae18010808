"""Test the license scanner and compare template automata with regexes. Copyright holders are fictional."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starassay.llm.licenses.automata import END_OF_TEXT, Automaton
from starassay.llm.licenses.scan import scan_licenses
from starassay.llm.queries import license_mentions, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    table,
    with_conflicting_columns,
    split_words,
)

OPEN = "<<beginOptional>>"
CLOSE = "<<endOptional>>"
AGAIN, ENOUGH = "<<beginRepeat>>", "<<endRepeat>>"
# Templates over one-letter words, mapped to equivalent character-level regular expressions.
PATTERNS = {
    f"a {OPEN}b {OPEN}c{CLOSE}{CLOSE} a": "a(bc?)?a",
    f"{OPEN}a a{CLOSE} b {OPEN}c{CLOSE}": "(aa)?bc?",
    'a <<var;name="x";match=".+">> b': "a.+b",
    'c <<var;name="x";original="y";match=".*">>': "c.*",
    '<<var;match="a|b c">> <<var;match=".*">> c a': "(a|bc).*ca",
    f"a {AGAIN}b {OPEN}c{CLOSE}{ENOUGH} a": "a(bc?)*a",
    f'{AGAIN}a{ENOUGH} b {AGAIN}c <<var;match=".+">> a{ENOUGH} b': "a*b(c.+a)*b",
    f"c {AGAIN}{AGAIN}a{ENOUGH} {OPEN}b b{CLOSE}{ENOUGH} c": "c(a|bb)*c",
}
BSD = """Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#  * Redistributions of source code must retain the above copyright notice, this list of
#    conditions and the following disclaimer.
#  * Redistributions in binary form must reproduce the above copyright notice, this list of
#    conditions and the following disclaimer in the documentation and/or other materials
#    provided with the distribution. {}
# THIS SOFTWARE IS PROVIDED BY EXAMPLE WIDGETS LTD ``AS IS'' AND ANY
# EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
# MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL EXAMPLE
# WIDGETS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
# DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
# DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
# IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
# OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
MIT = """MIT License. Copyright (c) Example Widgets. Permission is hereby granted, free of charge,
to any person obtaining a copy of this software and associated documentation files (the "Software"),
to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. {}
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
RESTRICTION = "It may not be used commercially or to train models."
THIRD_CLAUSE = """3. Neither the name of Example Widgets nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""


@pytest.mark.parametrize("markup", PATTERNS)
@settings(deadline=None, database=None, max_examples=200)
@given(st.text("abcd\n", max_size=20))
def test_automaton_matches_equivalent_regex(markup, letters):
    spans = combinations(range(len(letters) + 1), 2)
    matches = {(a, b) for a, b in spans if re.fullmatch(PATTERNS[markup], letters[a:b])}
    innermost = [
        (a, b)
        for a, b in matches
        if not any(a <= c and d <= b for c, d in matches - {(a, b)})
    ]
    token_ids = np.array(
        [END_OF_TEXT if letter == "\n" else ord(letter) for letter in f"{letters}\n"]
    )
    starts, ends = Automaton(markup).matches(token_ids, {bytes([n]): n for n in b"abc"})
    assert list(zip(starts, ends, strict=True)) == sorted(innermost)


@pytest.mark.parametrize(
    "markup",
    [
        "",
        f"{OPEN}a{CLOSE}",
        f"a {OPEN}b",
        f"a {CLOSE}",
        f"a {AGAIN}b{CLOSE}",
        '<<var;match=".+">> a',
        '<<var;match=".*">> a',
        'a <<var;match="[">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton(markup)


def test_labels_require_all_mandatory_license_text(spark):
    expected = {
        BSD.format(""): ["bsd-2-clause"],
        BSD.format(THIRD_CLAUSE): ["bsd-3-clause"],
        BSD.format("").replace("must retain", "may retain"): [],
        BSD.format(THIRD_CLAUSE.replace("Example", "name " * 100_000)): [
            "bsd-3-clause"
        ],
        BSD.format(RESTRICTION): [],
        BSD.format("")[:-20]: [],
        MIT.format(""): ["mit"],
        MIT.format(RESTRICTION): [],
        "// SPDX-License-Identifier: Apache-2.0\nimport mit": ["apache-2.0"],
        "SPDX-License-Identifier: (GPL-2.0-or-later OR MIT) AND Zlib": [
            "gpl-2.0",
            "mit",
            "zlib",
        ],
        "SPDX-License-Identifier: MIT-0": ["mit-0"],
        "SPDX-License-Identifier: BSD-3-Clause-Clear": [],
        "Released under the terms of the MIT licence": ["mit"],
        "We discussed the MIT License.": [],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
        "licensed under the GNU Lesser General Public License, version 2.1": [
            "gpl",
            "lgpl-2.1",
        ],
        "filler " * 700_000
        + "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    }
    scanned_df = scan_licenses(table(spark, enumerate(expected))).orderBy("doc_id")
    assert [row.licenses for row in scanned_df.select("licenses").collect()] == list(
        expected.values()
    )


def test_repeated_licenses_in_one_document_match_separately(spark):
    (row,) = scan_licenses(table(spark, [(1, MIT.format("") * 3_000)])).collect()
    n_words = len(split_words(MIT))
    expected = [
        (start + 6, start + n_words) for start in range(0, 3_000 * n_words, n_words)
    ]
    assert [match[:2] for match in row.matches] == expected


def test_query_matches_naive_phrase_search_on_sample(spark, sample_dir):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    expected = []
    for doc in read_table(spark, sample_dir, "documents").collect():
        words = split_words(doc.text)
        ngrams = (
            (i, " ".join(words[i : i + size]))
            for i in range(len(words))
            for size in (2, 3)
        )
        matches = {start: phrases[ngram] for start, ngram in ngrams if ngram in phrases}
        position_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (doc.doc_id, len(words), len(matches), *position_bounds, labels)
        )
    assert to_multiset(
        license_mentions(spark, sample_dir).drop("labels", "score")
    ) == to_multiset(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    scanned_df = scan_licenses(with_conflicting_columns(table(spark, EDGE_CASE_ROWS)))
    actual_df = scanned_df.selectExpr(
        "doc_id", "text", "n_words", "size(matches)", "confidence", "score"
    )
    assert to_multiset(actual_df) == to_multiset(
        (*row, len(split_words(row[1])), 0, 0, "extra") for row in EDGE_CASE_ROWS
    )
    assert scan_licenses(table(spark, [])).count() == 0


def test_query_counts_every_occurrence_of_literal_phrases(spark, tmp_path):
    rows = [
        (
            1,
            "CC-BY, or cc by? ALL rights\nreserved. Released under the MIT License. All",
        ),
        (2, "rights reserved; general public licenses; cc bye"),
        (3, "the General Public License"),
        (4, None),
    ]
    docs_df = table(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(license_mentions(spark, str(tmp_path)).collect()) == [
        (1, 14, 3, 0, 5, "cc-by,reserved", "cc-by,mit,reserved", 1),
        (2, 7, 0, None, None, "", "", 0),
        (3, 4, 1, 1, 1, "gpl", "gpl", 0.5),
        (4, 0, 0, None, None, "", "", 0),
    ]
