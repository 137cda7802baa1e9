"""Results against plain readings of the same texts, round trips and held-out documents."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.made import documents, sentence, texts
from tillroll.llm import (
    decontaminate,
    language_model,
    license_scan,
    line_dedup,
    line_frequency,
    near_duplicates,
    personal_data,
    quality_classifier,
    source_mix,
    token_files,
)
from tillroll.session import scratch_path

SPACE = re.compile("[ \t-\r]+")


def small(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text):
    return [x for x in SPACE.split(small(text)) if x]


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", small(text))


def test_token_files_round_trip(spark):
    definition = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(spark, "test-tokens")
    token_files.write_token_files(documents(spark), path, definition)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(definition), 0
    for i, text in enumerate(texts()):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (list(rows[i].tokens), rows[i].start, rows[i].n_tokens) == (expected, start, len(expected))
        start += len(expected)


def test_encoder_tokenizes_a_word_once_whatever_punctuation_follows():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    encoder, tokenizer = token_files.WordEncoder(definition), Tokenizer.from_str(definition)
    # Made-up texts.
    texts = ["Turnips, été", None, "turnips!! (turnips) turnips?! İ! été; don't", "", " <|endoftext|>turnips! ", "turnips..."]
    ids, ends = encoder.encode(pa.array(texts), 1)
    expected = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == expected

    encoded, encode = [], encoder._encode
    encoder._encode = lambda words, *how: encoded.extend(words) or encode(words, *how)
    encoder.encode(pa.array(["turnips; turnips: été!"]), 1)
    assert not any("turnips" in text or "été" in text for text in encoded)


def test_near_duplicates_against_all_pairs(spark):
    sets = []
    for text in texts():
        found = words(text)
        size = min(5, len(found))
        sets.append({tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set())
    component = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    rows = near_duplicates.near_duplicates(documents(spark)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)
    }


def test_pairs_meet_in_a_list_that_they_truly_share(spark):
    """Equal sketches do not mean that two texts have a list in common."""
    import random

    text = sentence(random.Random(3), 60)
    size = near_duplicates.COORDINATES
    sketch = bytearray(size * near_duplicates.ROWS)
    classes = [(i, [1000 * i + k for k in range(size)], sketch) for i in (1, 2)]
    for _, places, _ in classes:
        places[3] = 7
    postings = [(places[k], k, 0b1001, i, i) for i, places, _ in classes for k in (0, 3)]
    links = near_duplicates._all_pairs(
        spark.createDataFrame(postings, "place long, coordinate int, listed long, id long, component long"),
        spark.createDataFrame(classes, "id long, places array<long>, sketch binary"),
        spark.createDataFrame([(1, text), (2, text + " end")], "id long, text string"),
    )
    assert [tuple(x) for x in links.collect()] == [(1, 2)]


def test_repeated_lines_against_plain_reading(spark):
    holders = defaultdict(set)
    key = lambda line: small(line.strip(" \t\n\x0b\x0c\r"))
    for i, text in enumerate(texts()):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= 5}
    assert gone
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents(spark)).collect()}
    for i, text in enumerate(texts()):
        lines = (text or "").split("\n")
        kept = [x for x in lines if gone.get(key(x), i) == i]
        assert (rows[i].text, rows[i].n_lines, rows[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_benchmark_passages_against_plain_reading(spark):
    found = texts()
    items = {"long": " ".join(found[4].split()[1:14]) if len(found[4].split()) > 14 else found[59], "short": "Lamp, LAMP", "none": "..."}
    expected = {}
    for i, text in enumerate(found):
        own, hit, names = terms(text), set(), set()
        for name, item in items.items():
            of = terms(item)
            size = min(10, len(of))
            windows = {tuple(of[k : k + size]) for k in range(len(of) - size + 1)} if of else set()
            for k in range(len(own)):
                if size and tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names.add(name)
        expected[i] = (len(own), len(hit), sorted(names))
    rows = decontaminate.find_passages(documents(spark), spark.createDataFrame(list(items.items()), "item_id string, text string"), block=3).collect()
    assert {r.doc_id: (r.n_words, sum(x.words for x in r.spans), r["items"]) for r in rows} == expected


def test_text_measures_against_plain_reading(spark):
    for r in line_frequency.text_measures(documents(spark)).collect():
        text = texts()[r.doc_id] or ""
        found = [x for x in SPACE.split(text) if x]
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if SPACE.sub("", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found),
            sum(map(len, found)),
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len(repeated),
        )


def test_boilerplate_of_a_host_is_removed(spark):
    import random

    rng = random.Random(4)
    rows = [(i, sentence(rng, 20) + "\nSubscribe to our letter", "host", len("x")) for i in range(12)]
    rows += [(50, "Subscribe to our letter\n" + sentence(rng, 8), "host", 1), (51, sentence(rng, 20) + "\nSubscribe to our letter", "other", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    kept = {r.doc_id: r.text for r in line_frequency.clean_documents(docs, max_docs=5).collect()}
    assert set(kept) == {*range(12), 51}  # the one that had little else is rejected
    assert all(("Subscribe" in text) == (i == 51) for i, text in kept.items())


def test_boilerplate_is_counted_in_different_documents(spark):
    import random

    rng = random.Random(6)
    menu = [f"Menu entry number {k}" for k in range(6)]
    found = ["\n".join([sentence(rng, 20), *menu]) for _ in range(12)]
    copied = f"{sentence(rng, 20)}\n{sentence(rng, 20)}\n{menu[0]}"
    found += [copied] * 40
    docs = spark.createDataFrame([(i, text, "host") for i, text in enumerate(found)], "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_frequency.clean_documents(docs, max_docs=5).collect()}
    assert kept == {i: "\n".join(x for x in text.split("\n") if x not in menu) for i, text in enumerate(found)}


def test_source_mix_meets_its_targets(spark):
    import random

    rng = random.Random(2)
    rows = [(i, sentence(rng, rng.randint(1, 60)), None if i % 10 == 0 else f"s{min(i % 10, 4)}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = source_mix.mix_sources(docs)
    found = plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect()
    assert sum(r.target for r in found) == pytest.approx(sum(r["size"] for r in found))
    assert all(abs(r.taken - r.target) <= 180 and r.target <= 3 * r["size"] + 1e-6 for r in found)
    assert plan.where("taken > 3 * size").isEmpty()
    again = source_mix.mix_sources(docs.repartition(3))
    assert plan.select("doc_id", "taken").exceptAll(again.select("doc_id", "taken")).isEmpty()


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


PLAIN_FORMS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
    (r"[0-9]([ -]?[0-9])+", lambda v, d: 12 <= len(d) <= 19 and luhn(d)),
    (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
]


def test_personal_data_against_plain_forms(spark):
    import random

    # Random characters and numbers made up for the test.
    rng = random.Random(5)
    found = [None, "", "a@b.c_d@e.f x", "1.2.3.4.5.6.7.8", "999.1.1.1.1", "4465758382889437 4465 7583 8288 9437", "+1 (310) 555-4510", "1 " * 3000, "a." * 3000 + "@b" + ".c" * 3000]
    found += ["".join(rng.choice("11234567890 -.+()@a_é\n") for _ in range(rng.choice([20, 60, 200]))) for _ in range(600)]
    for r in personal_data.find_personal_data(documents(spark, found)).collect():
        expected = [
            (m.start(), kind, m.end())
            for kind, (form, valid) in enumerate(PLAIN_FORMS)
            for m in re.finditer(form, found[r.doc_id] or "")
            if valid(m[0], re.sub("[^0-9]", "", m[0]))
        ]
        assert [tuple(x) for x in r.spans] == sorted(expected)


def test_personal_data_found_by_context(spark):
    # Phone numbers made up for the test; every third lacks the usual form.
    found = [f"note {i} my phone number: " + (f"+1 (310) 555-{1000 + i}" if i % 3 else f"310555{1000 + i}") + " thanks" for i in range(60)]
    found += [f"the total 12345{i} of +1 (310) 555-{1000 + i} the cat and the dog of the house" for i in range(20)]
    rows = personal_data.find_personal_data(documents(spark, found)).collect()
    assert {found[r.doc_id][x.start : x.end] for r in rows for x in r.discovered} == {f"310555{1000 + i}" for i in range(0, 60, 3)}


def test_personal_data_found_by_what_was_found_before(spark):
    # Phone numbers made up for the test; no number after "mobile" has the usual form.
    found = [f"note {i} phone: +1 (310) 555-{1000 + i} thanks" for i in range(40)]
    found += [f"note {i} phone: 310555{2000 + i} thanks" for i in range(20)]
    found += [f"other {i} mobile 310555{2000 + i} thanks" for i in range(20)]
    found += [f"other {i} mobile 310555{3000 + i} thanks" for i in range(5)]
    rows = personal_data.find_personal_data(documents(spark, found)).collect()
    assert {r.doc_id: [found[r.doc_id][x.start : x.end] for x in r.discovered] for r in rows} == {
        i: re.findall("310555[0-9]+", text) for i, text in enumerate(found)
    }


def test_personal_data_of_any_length_found_by_context(spark):
    # Phone numbers and a user name made up for the test.
    found = [f"note {i} phone: +1 (310) 555-{1000 + i} thanks" for i in range(40)]
    values = ["310 555 1003", "(310) 555-1003", "310 - 555 - 1003", "maria82", "5551003"]
    found += [f"note phone: {value}, thanks for 12 of 15 lamps" for value in values]
    rows = personal_data.find_personal_data(documents(spark, found)).collect()
    assert {r.doc_id: [found[r.doc_id][x.start : x.end] for x in r.discovered] for r in rows} == {
        i: [values[i - 40]] if i >= 40 else [] for i in range(len(found))
    }


def test_personal_data_after_long_words(spark):
    # Phone numbers made up for the test, after a word longer than most texts.
    link = "https://example.org/" + "a" * 150
    found = [f"note {i} {link} +1 (310) 555-{1000 + i} thanks" for i in range(40)]
    found += [f"other {i} {link} 310555{2000 + i} thanks" for i in range(5)]
    rows = personal_data.find_personal_data(documents(spark, found)).collect()
    assert sum(len(r.discovered) for r in rows) == 5


def test_personal_data_in_a_long_log(spark):
    """Time in proportion: the matches of one text are never searched or copied for each other one."""
    import time

    # Addresses and numbers made up for the test.
    seconds = []
    for n in (2_000, 100_000):
        docs = documents(spark, [" ".join(f"user{i}@example.org called {310_000_000 + i}" for i in range(n))])
        started = time.monotonic()
        (row,) = personal_data.find_personal_data(docs).collect()
        seconds.append(time.monotonic() - started)
        assert len(row.spans) == n
    assert seconds[1] < 50 * seconds[0]


def test_license_blocks_against_all_blocks(spark):
    notice = license_scan.NOTICES[3][1].split()
    found = texts() + [f"so {' '.join(notice[: 7 + k])} here" for k in range(8)] + ["Under the MIT License; under the mit license", "CC-BY-NC"]
    mit = next(of for label, of in license_scan.NOTICES if label == "mit").split()
    spread = range(len(found), len(found) + 29)
    found = found[:-2] + [" ".join(["so"] * k + mit[:14] + ["lamp"] * 20 + mit[14:]) for k in range(29)] + found[-2:]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, found)).collect()}
    matches = 0
    for i, text in enumerate(found):
        own = terms(text)
        for label, of in license_scan.NOTICES:
            want, size = set(terms(of)), 2 * len(terms(of))
            enough = lambda part: len(want.intersection(part)) >= 0.8 * len(want) - 1e-9
            blocks = [x for x in rows[i].blocks if x.label == label]
            for start in range(len(own)) if enough(own) else ():
                if enough(own[start : start + size]):
                    matches += 1
                    assert any(x.first_word < start + size and start <= x.last_word for x in blocks)
        for x in rows[i].blocks:
            assert any(
                len(set(terms(of)).intersection(own[x.first_word : x.last_word + 1])) == x.shared >= 0.8 * len(set(terms(of))) - 1e-9
                for label, of in license_scan.NOTICES
                if label == x.label
            )
    assert matches and all(rows[i - 2].labels == ["mit"] for i in spread)
    assert [(x.label, x.first_word) for x in rows[len(found) - 2].phrases] == [("mit", 0), ("mit", 4)]
    assert rows[len(found) - 1].labels == ["cc-by-nc"]


def test_neighbouring_notices_both_name_their_license(spark):
    notices = dict(license_scan.NOTICES)
    found = [f"{notices['cc-by']}. {notices['mit']}", notices["cc-by-nc"], notices["gpl-3"]]
    rows = {r.doc_id: r.labels for r in license_scan.scan_licenses(documents(spark, found)).collect()}
    assert rows == {0: ["cc-by", "mit"], 1: ["cc-by-nc"], 2: ["gpl-3"]}


def test_sibling_licenses_are_told_apart(spark):
    gnu = (
        "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public License "
        "as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version. "
        "You should have received a copy of the GNU {1}General Public License along with this {0}."
    )
    creative = "This work is licensed under a Creative Commons Attribution{} License."
    headers = {
        "gpl-2": gnu.format("program", "", "2"),
        "gpl-3": gnu.format("program", "", "3"),
        "lgpl-2.1": gnu.format("library", "Lesser ", "2.1"),
        "lgpl-3": gnu.format("library", "Lesser ", "3"),
        "agpl-3": gnu.format("program", "Affero ", "3"),
        "cc-by": creative.format(" 4.0 International"),
        "cc-by-sa": creative.format("-ShareAlike 4.0 International"),
        "cc-by-nd": creative.format("-NoDerivatives 4.0 International"),
        "cc-by-nc-nd": creative.format("-NonCommercial-NoDerivs 3.0 Unported"),
        "cc-by-nc-sa": creative.format("-NonCommercial-ShareAlike 4.0 International"),
    }
    wanted = [{label} for label in headers] + [{a, b} for a in headers for b in headers if a != b]
    found = [headers[a] for a in headers] + [f"{headers[a]}\n{headers[b]}" for a in headers for b in headers if a != b]
    rows = {r.doc_id: set(r.labels) for r in license_scan.scan_licenses(documents(spark, found)).collect()}
    assert [rows[i] for i in range(len(found))] == wanted


def test_every_notice_has_its_own_label(spark):
    rows = {r.doc_id: r.labels for r in license_scan.scan_licenses(documents(spark, [text for _, text in license_scan.NOTICES])).collect()}
    assert [rows[i] for i in range(len(rows))] == [[label] for label, _ in license_scan.NOTICES]


def test_quality_of_held_out_documents(spark, data_root):
    tables = [spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet")) for name in ("documents", "labels")]
    rows = quality_classifier.score_documents(*tables).join(tables[1], "doc_id").where("held_out").select("score", "quality").collect()
    right = sum((r.score >= 0.3) == (r.quality == 1) for r in rows)
    assert len(rows) > 50 and right >= 0.95 * len(rows)


def test_language_model_base_and_gain(spark):
    import random

    rng = random.Random(8)
    passage = " ".join(f"{a}{b}" for a, b in zip(sentence(rng, 60).split(), sentence(rng, 60).split()))
    found = texts() + [f"{sentence(rng, 20)} {passage}" for _ in range(30)]
    rows = language_model.score_texts(documents(spark, found), F.col("doc_id") % 5 != 1).collect()
    counts = Counter(x for i, text in enumerate(found) if i % 5 != 1 for x in [*words(text), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        own = [*words(found[r.doc_id]), None]
        base = sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (distinct + 1))) for x in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(x in counts for x in own), total)
        assert r.base_score == pytest.approx(base)
        assert r.score <= 0
    repeats = [r for r in rows if r.doc_id >= len(texts()) and not r.learned]
    assert repeats and all(r.score > r.base_score + 30 for r in repeats)


def test_mixed_predictions_are_a_distribution():
    """Over all words that could come next, the mix of the three predictions adds up to one."""
    import numpy as np

    words_after = 6
    base = np.full(words_after, 1 / words_after)
    pair, triple = np.array([3, 1, 0, 0, 0, 0]) / 4, np.array([0, 0, 1, 0, 0, 0])
    ratios = np.stack([triple / base, pair / base])
    mixer = language_model.ContextMixer()
    slots = np.zeros((language_model.BITS, language_model.PREDICTORS, words_after), int)
    gains = mixer.gains(ratios, slots, np.zeros((language_model.BITS, words_after), int))
    assert (gains * base).sum() == pytest.approx(1)
