"""Corpus operators on small rows made up for the tests, odd ones included."""

import itertools
import random

import pytest
import xxhash

from corpus_pipeline import keep_known_languages
from lograft.llm.decontamination import find_leaks, remove_leaks
from lograft.llm.fingerprints import fingerprint_documents
from lograft.llm.language import language_of, train
from lograft.llm.licenses import license_templates, scan_licenses
from lograft.llm.packing import best_bucket_lengths, pack_by_length
from lograft.llm.revisits import resolve_revisits
from lograft.llm.simhash import near_duplicates, simhash

SCHEMA = "doc_id long, text string, fingerprint string, block int"  # the last two clash with inner names
ODD = [(None, "no id", "x", 1), (1, None, None, None), (2, "", "", 2), (3, "one", "y", 3), (3, "one", "y", 3),
       (4, "word " * 30_000, None, 4)]


def test_simhash_by_definition():
    text = b"The cat sat on the mat the cat sat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    assert simhash(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(b" \n") == 0


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [rng.choices("abcdefghij", k=200) for _ in range(8)]
    rows = []
    for i in range(80):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(200)] = "zz"
        rows.append((10 + i, " ".join(words), None, None))
    rows += ODD
    prints = [simhash((t or "").encode()) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    expected = sorted((str(r[0]), str(min((rows[j][0] for j in range(len(rows)) if group[j] == group[i]
                                           and rows[j][0] is not None), default=None))) for i, r in enumerate(rows))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == expected


def test_buckets_have_least_padding():
    histogram = {3: 5, 4: 1, 9: 2, 10: 7, 31: 1, 40: 3}

    def padded(ends):
        return sum(c * min(e for e in ends if e >= n) for n, c in histogram.items())

    for k in (1, 2, 3, 6, 9):
        best = min(padded([*c, 40]) for m in range(k) for c in itertools.combinations([3, 4, 9, 10, 31], m))
        found = best_bucket_lengths(histogram, k)
        assert len(found) <= k and padded(found) == best


def test_batches_hold_every_token_once(spark):
    rows = [(i, i * 7 % 50) for i in range(200)] + [(None, 3), (1, None), (5, 35)]
    got = pack_by_length(spark.createDataFrame(rows, "doc_id long, n_tokens long"), 4, 20, 60).collect()
    assert sum(r.n_tokens for r in got) == sum(n or 0 for _, n in rows)
    assert len({(r.bucket_length, r.batch, r.slot) for r in got}) == len(got)
    assert all(r.n_tokens <= r.bucket_length <= 20 and (r.slot + 1) * r.bucket_length <= 60 for r in got)


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    words = {"en": "the of and that with this from have".split(), "de": "der und nicht auch über eine für zu".split()}
    rows = [(i, " ".join(rng.choices(words[k], k=12)), k) for i in range(60) for k in words] + [(0, None, "en"), (1, "x", None)]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [("the and from", "en"), ("nicht über eine", "de"), (None, "und"), ("", "und"), ("12 3!", "und")]
    got = spark.createDataFrame(asked, "text string, wanted string").select(language_of("text", model)["lang"], "wanted")
    assert all(a == b for a, b in got.collect())


def test_fingerprints(spark):
    rows = [*ODD, (9, "different words here " * 9, None, None)]
    got = fingerprint_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.n_chars for r in got) == sorted(len(r[1] or "") for r in rows)
    assert len({r.fingerprint for r in got if r.doc_id == 3}) == 1
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_leaks(spark):
    question, answer = "Which river runs through the old town of Lenz?", "It is the long green river Ahr."
    item = f"{question} {answer}"
    rows = [*ODD, (20, f"Intro text. {item} More.", None, None), (21, question, None, None), (22, item.upper(), None, None)]
    items = spark.createDataFrame([(1, item), (2, "Quite another item about birds and trees."), (3, None)],
                                  "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()) == [(20, 1), (22, 1)]
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_take_no_other_document_without_id(spark):
    item = "Which river runs through the old town of Lenz? It is the long green river Ahr."
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(None, item), (None, "clean"), (None, None), (7, item), (7, "clean too")],
                                 "doc_id long, text string")
    left = remove_leaks(docs, items).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in left) == [("7", "clean too"), ("None", "None"), ("None", "clean")]


def test_texts_stay_where_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "Some text", None), (2, None, None), (3, "12 3!", None), (4, "Été", None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_licenses(spark):
    rows = [*ODD, (30, "Some text.\nreleased under the MIT license!\nMore", None, None), (31, "Under the hood", None, None)]
    got = scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.doc_id, r.line_no, r.license) for r in got] == [(30, 2, "MIT")]


def test_licenses_across_lines_and_inside_them(spark):
    texts = dict(license_templates())  # the full text is the last of each licence
    header = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU "
              "General Public License as published by\n# the Free Software Foundation, either version 3 of the License, "
              "or\n# (at your option) any later version.\n")
    prose = " ".join(f"bird{i} and tree{i}." for i in range(200)) + " "
    rows = [(1, f"{prose}\n{texts['MIT']}\n{prose}"), (2, f"import os\n{header}print(1)\n{prose}"),
            (3, f"{prose}Released under the MIT License. {prose}"), (4, texts["GPL-3.0"]), (5, prose),
            (6, f"{prose}\n{texts['ISC']}\n{prose}\n{texts['ISC']}")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {(r.doc_id, r.line_no, r.license) for r in got}
    assert {(2, 2, "GPL-3.0"), (3, 1, "MIT"), (4, 0, "GPL-3.0")} <= found
    assert [r.license for r in got if r.doc_id in (1, 6)] == ["MIT", "ISC", "ISC"]
    assert {r.doc_id for r in got} == {1, 2, 3, 4, 6}


def test_revisits(spark):
    rows = [(1, "http://a.org/x/", 10, 200, {"ETag": '"1"', "Content-Length": "4", "Age": "1"}, "body"),
            (2, "https://A.org/x#top", 20, 304, {"etag": 'W/"1"', "content-length": "0", "age": "2"}, None),
            (3, "http://a.org/x", 30, 304, {"etag": '"2"'}, None), (4, "http://a.org/x", 5, 304, {"etag": '"1"'}, None),
            (5, None, 40, 304, None, None), (6, "http://a.org/x", 50, 304, None, None)]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at long, http_status int, "
                                           "headers map<string,string>, payload string")
    got = {r.record_id: r for r in resolve_revisits(captures).collect()}
    assert {k: r.outcome for k, r in got.items()} == {2: "resolved", 3: "validator mismatch", 4: "no earlier response",
                                                      5: "no earlier response", 6: "no validator"}
    assert got[2].payload == "body" and got[2].headers == {"etag": 'W/"1"', "content-length": "4", "age": "2"}


@pytest.mark.parametrize("operator", [near_duplicates, fingerprint_documents, scan_licenses])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
