"""Neighbour search, licence scan and language identification."""

from __future__ import annotations

import math
import re

import numpy as np

from flightmart.llm import language_id
from flightmart.llm.license_rules import signature_rules
from flightmart.llm.licenses import find_licenses, scanner
from flightmart.llm.neighbours import MultiIndex, nearest


def test_index_finds_every_code_within_the_radius():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 256, (500, 4)).astype(np.uint8)
    index = MultiIndex(codes)
    apart = np.bitwise_count(codes ^ codes[0]).sum(1)
    for radius in (0, 1, 3, 9, 14, 32):
        assert index.within(codes[0], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_search_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((1500, 32)) * rng.uniform(0.5, 2, (1500, 1))).tolist()
    vectors += [vectors[0]] * 30 + [None, [0.0] * 32, [math.nan] * 32, [1.0, None], [2.0, 1.0]]
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, rank int")
    found = nearest(frame.where("vec_id % 20 = 0"), frame).collect()
    held = np.array(vectors[:1530])
    hits = total = 0
    for query in range(0, 1530, 20):
        scores = held @ held[query]
        order = [i for i in np.lexsort((np.arange(1530), -scores.round(9))) if i != query][:20]
        rows = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r[0] for r in rows] == list(range(1, 21))
        assert all(abs(score - scores[i]) < 1e-9 for _, i, score in rows)
        hits, total = hits + len(set(order) & {r[1] for r in rows}), total + 20
    assert hits / total >= 0.9
    # Of equally near copies, those with the smallest ids are returned.
    ranked = [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 0]
    copies = [i for i in ranked if i >= 1500]
    assert copies == list(range(1500, 1500 + len(copies))) and len(copies) > 5
    assert nearest(frame.limit(0), frame).count() == 0 and nearest(frame, frame.limit(0)).count() == 0


def test_lone_vectors_beside_dense_groups_find_all_neighbours(spark):
    rng = np.random.default_rng(5)
    groups = np.repeat(rng.standard_normal((60, 64)), 50, axis=0)
    held = np.vstack([groups + 0.05 * rng.standard_normal(groups.shape), rng.standard_normal((30, 64))])
    held /= np.linalg.norm(held, axis=1, keepdims=True)
    rows = [(i, v) for i, v in enumerate(held.tolist())] + [(4000 + i, [float(i), 1.0, 0.0]) for i in range(5)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(frame.where("vec_id >= 3000 or vec_id % 50 = 0"), frame).toPandas()
    ranks = found.groupby("query_id")["rank"].apply(sorted)
    assert all(ranks[i] == list(range(1, 21)) for i in [*range(0, 3000, 50), *range(3000, 3030)])
    assert all(ranks[i] == [1, 2, 3, 4] for i in range(4000, 4005))  # as many as there are
    hits = 0
    for query in range(3000, 3030):
        order = [i for i in np.argsort(-(held @ held[query])) if i != query][:20]
        hits += len(set(order) & set(found.vec_id[found.query_id == query]))
    assert hits / 600 >= 0.95


def test_license_detections(spark):
    # Made-up notices.
    texts = [
        "Released under the MIT License. CC-BY-NC cc by nc",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License)",
        "no licence here, émit license",
        None,
        "",
        "cc by nc " * 30_000,
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    phrases = {"under the mit license": "mit", "cc by nc": "nc"}
    found = {r["doc_id"]: r for r in find_licenses(frame, phrases).collect()}
    words = {i: len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())) for i, t in enumerate(texts)}
    assert {i: r["n_words"] for i, r in found.items()} == words
    listed = {i: [(d["label"], d["first"]) for d in r["detections"] if d["phrase"]] for i, r in found.items()}
    assert listed[0] == [("mit", 1), ("nc", 5), ("nc", 8)] and len(listed[6]) == 30_000
    kept = {i: {d["label"] for d in r["detections"] if d["kept"]} for i, r in found.items()}
    assert kept[1] == {"apache-2"} and kept[2] == {"apache-2"}  # not a version-less "apache" as well
    assert kept[3] == kept[4] == kept[5] == set()


def _example(rng, pattern):
    """A text that a signature matches, with options taken at random."""
    pattern = re.sub(r"\.\{\d+,\d+\}", "any words ", pattern).replace(r"\d", "4").replace("[sc]", "s")
    while group := re.search(r"\(\?:([^()]*)\)(\??)", pattern):
        chosen = rng.choice(group[1].split("|")) if not group[2] or rng.random() < 0.5 else ""
        pattern = pattern[: group.start()] + str(chosen) + pattern[group.end() :]
    return re.sub(r"(.)\?", lambda m: m[1] if rng.random() < 0.5 else "", pattern)


def test_keywords_skip_no_rule_that_matches():
    rng = np.random.default_rng(3)
    rules = signature_rules()
    quick = scanner(rules, {})
    # A word that every text has, so that all patterns are tried.
    full = scanner([rule._replace(needs=frozenset(["sample"])) for rule in rules], {})
    for rule in rules:
        for _ in range(8):
            text = f"sample {_example(rng, rule.pattern)} end"
            assert quick(text) == full(text), text
            assert rule.label in {d[0] for d in full(text)[1]}, text
    # Made-up notices.
    notices = {"GPLv3": "gpl-3", "GPLv2": "gpl-2", "LGPLv3": "lgpl-3", "AGPLv3": "agpl-3", "Apache2": "apache-2", "MPL2": "mpl-2"}
    for name, label in (notices | {"MIT No Attribution": "mit-0"}).items():
        assert {d[0] for d in quick(f"Licensed under {name}.")[1] if d[5]} == {label}


def _sentences(rng, letters, n):
    """Made-up words over an alphabet stand for a language."""
    return [" ".join("".join(rng.choice(list(letters), 5)) for _ in range(30)) for _ in range(n)]


def test_languages_on_held_back_texts(spark):
    rng = np.random.default_rng(6)
    rows = [(t, lang) for lang, letters in {"aa": "abcdeé", "bb": "defghß", "cc": "жшщabd"}.items() for t in _sentences(rng, letters, 120)]
    frame = spark.createDataFrame(rows + [(None, "aa"), ("x", None), ("", "bb")], "text string, lang string")
    model = language_id.learn(frame)
    tested = [(i, t, lang) for i, (lang, letters) in enumerate({"aa": "abcdeé", "bb": "defghß", "cc": "жшщabd"}.items()) for t in _sentences(rng, letters, 40)]
    odd = [(7, None, "und"), (7, "", "und"), (None, "12 -- 3", "und"), (7, "abcde " * 100_000, "aa")]
    docs = spark.createDataFrame(tested + odd, "doc_id long, text string, lang_pred string")
    found = language_id.identify(docs, model).toPandas()
    right = [a == b for a, b in zip(found.lang_pred, [r[2] for r in tested + odd], strict=True)]
    assert np.mean(right) > 0.95 and all(right[-4:]) and found.score.between(0, 1).all()
    kept = language_id.keep_known_languages(docs, model)
    assert kept.columns == docs.columns and kept.count() == (~found.rejected).sum() >= 0.95 * len(tested)
    nothing = language_id.learn(frame.limit(0))
    assert {r["lang_pred"] for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_texts_in_an_unknown_language_are_rejected(spark):
    rng = np.random.default_rng(16)
    letters = {"aa": "abcdeé", "bb": "defghß", "cc": "cdghij", "dd": "abghkl"}  # made-up languages
    texts = {lang: [" ".join(_sentences(rng, used, 6)) for _ in range(150)] for lang, used in letters.items()}
    for unknown in letters:
        known = [(text, lang) for lang, part in texts.items() if lang != unknown for text in part]
        model = language_id.learn(spark.createDataFrame(known[::2], "text string, lang string"))
        accepted = [language_id._best(model, text)[2] for text, _ in known[1::2]]
        assert np.mean(accepted) >= 0.98, unknown
        assert np.mean([language_id._best(model, text)[2] for text in texts[unknown]]) <= 0.1, unknown


def test_copies_of_a_text_are_learned_once(spark, monkeypatch):
    monkeypatch.setattr(language_id, "FIT_ROWS", 100)
    learned = []
    train = language_id.train

    def observed(counts, labels, languages):
        learned.append((counts, labels))
        return train(counts, labels, languages)

    monkeypatch.setattr(language_id, "train", observed)
    rng = np.random.default_rng(7)
    rows = [(t, lang) for lang, letters in {"aa": "abcde", "bb": "fghij"}.items() for t in _sentences(rng, letters, 50)]
    copied = [(t, "aa") for t in _sentences(rng, "abcde", 5) for _ in range(200)]
    language_id.learn(spark.createDataFrame(rows + copied, "text string, lang string"))
    (counts, labels), = learned
    assert len(np.unique(counts, axis=0)) == len(counts) and (labels == 1).sum() == 50 and (labels == 0).sum() > 35


def test_notices_get_their_full_label():
    # Made-up notices and the labels that they declare.
    notices = {
        "Licensed under the GPL": "gpl",
        "Licensed under the LGPL": "lgpl",
        "MIT licensed": "mit",
        "Mozilla Public License Version 2.0": "mpl-2",
        "CC BY-NC-SA 4.0": "cc-by-nc-sa",
        "SPDX-License-Identifier: MPL-1.1": "mpl-1.1",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991": "gpl-2",
        "Licensed under MIT and Apache-2.0": "apache-2,mit",
        "GNU Lesser General Public License v3": "lgpl-3",
        "a licence to walk by the sea": "",
    }
    scan = scanner(signature_rules(), {})
    for notice, labels in notices.items():
        assert ",".join(sorted({d[0] for d in scan(notice)[1] if d[5]})) == labels, notice
