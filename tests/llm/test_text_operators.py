"""Quality bands, licences, languages, toxicity and URL rules on small made-up rows."""

import collections
import random

from pyspark.sql import functions as F

from cdmaudit.llm import compression, language_id, licenses, toxicity, url_filter
from tests.llm.helpers import ODD_ROWS, PROSE, WORD, documents, no_documents, odd_documents

# --- compression bands ----------------------------------------------------------------------------


def brute_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = collections.Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_text_statistics_equal_the_plain_definition(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abc") for _ in range(n)) for n in range(0, 60, 7)]
    texts += [row[1] for row in ODD_ROWS if not row[1] or len(row[1]) < 1000] + ["a b\nc\na b\n \n \n#x <y>"]
    rows = compression.with_statistics(documents(spark, texts)).select("text", "statistics.*").collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_statistics(r.text)


def test_bands_keep_prose_and_reject_repetition_and_noise(spark):
    rng = random.Random(2)
    syllables = ["ka", "lo", "mi", "ter", "sun", "ve", "dor", "pri", "an", "est", "ul", "go"]

    def prose(n):
        return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(n))

    good = [prose(rng.randrange(60, 900)) for _ in range(400)]
    measured = compression.with_statistics(documents(spark, good)).select("statistics.*")
    bands = compression.fit_bands(measured)
    repetitive = " ".join(f"{rng.choice('ab')}{rng.choice('xy')} {i % 7}" for i in range(600))
    noise = "".join(chr(rng.randrange(33, 127)) if rng.random() > 0.1 else " " for _ in range(3000))
    texts = [prose(300), prose(120), repetitive, noise, None, "", "too short"]
    judged = compression.with_verdict(compression.with_statistics(documents(spark, texts)), bands)
    assert [r.kept for r in judged.orderBy("doc_id").collect()] == [True, True, False, False, False, False, False]


def test_noise_at_the_end_of_a_long_text_is_found(spark):
    rng = random.Random(12)
    words = ["".join(rng.choice("aeinrst") for _ in range(rng.randrange(2, 9))) for _ in range(900)]
    text, whole = " ".join(rng.choice(words) for _ in range(9000)), 5 * compression.CHUNK_BYTES
    # Noise made up for the test; it is shorter than a chunk.
    noise = "".join(chr(rng.randrange(33, 127)) if rng.random() > 0.1 else " " for _ in range(compression.CHUNK_BYTES - 1))
    docs = documents(spark, [text[:whole], text[: whole + len(noise)], text[:whole] + noise])
    judged = compression.with_verdict(compression.with_statistics(docs), compression.PROSE)
    rows = judged.orderBy("doc_id").select("kept", "statistics.*").collect()
    assert [r.kept for r in rows] == [True, True, False]
    assert rows[2].ratio < 0.7 and rows[2].chunk_high > compression.PROSE.chunk_high


def test_bands_without_good_documents_are_those_for_prose(spark):
    labels = spark.createDataFrame([(1, 0), (None, 1)], "doc_id long, quality int")
    assert compression.learn_bands(compression.with_statistics(odd_documents(spark)), labels) == compression.PROSE
    assert compression.fit_bands(compression.with_statistics(no_documents(spark)).select("statistics.*")) == compression.PROSE


def test_few_long_documents_count_among_many_short_ones(spark):
    words = "transform(sequence(1, if(id < 42, 1000, 12)), i -> hex(crc32(concat(id, '-', i))))"
    docs = spark.range(30_000).selectExpr("id AS doc_id", f"array_join({words}, ' ') AS text")
    bands = compression.learn_bands(compression.with_statistics(docs), docs.selectExpr("doc_id", "1 AS quality"))
    assert 13.25 in bands.log_bytes  # the class of 2 ** 13 bytes and more


def test_statistics_of_odd_rows_and_of_none(spark):
    docs = odd_documents(spark, extra="ratio")
    judged = compression.with_verdict(compression.with_statistics(docs), compression.PROSE)
    assert judged.count() == len(ODD_ROWS) and judged.where("kept IS NULL").count() == 0
    assert compression.with_statistics(no_documents(spark)).count() == 0


# --- licences -------------------------------------------------------------------------------------


def test_licence_phrases_and_templates(spark):
    texts = [
        "Intro. Licensed under the terms of the Apache License, Version 2.0; see there.",
        "Licensed under the Apache License, Version 3.0",
        "CC BY, cc-by! MIT license",
        "Copyright (c) 2019 The made-up authors. All rights reserved",
        "copyright all rights reserved by nobody",
        "general public license of gnu",
        None,
        "",
    ]
    rows = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").select("licenses.*").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows[:4]] == [
        (1, 7, 7, "apache"),
        (1, 3, 3, "apache"),
        (3, 0, 4, "cc-by,mit"),
        (0, None, None, ""),
    ]
    assert [r.labels for r in rows] == [
        "apache,apache-2.0", "apache", "cc-by,mit", "all-rights-reserved", "all-rights-reserved", "", "", ""
    ]
    assert [r.score for r in rows] == [1.0, 0.5, 0.5, 1.0, 1.0, 0.0, 0.0, 0.0]
    assert licenses.scan_licenses(odd_documents(spark, extra="labels")).count() == len(ODD_ROWS)
    assert licenses.scan_licenses(no_documents(spark)).count() == 0


def test_template_regions():
    matcher = licenses.TemplateMatcher({"x": ["one [[two [[three]]]] {2} four", "one five"]})
    accepted = ["one four", "one two four", "one two three four", "one a b four", "one two three a b four", "zero one five"]
    rejected = ["one a b c four", "two four", "one", "five one"]
    assert all(matcher.labels(text.encode().split()) == {"x"} for text in accepted)
    assert not any(matcher.labels(text.encode().split()) for text in rejected)


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
MIT_END = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
ISC_END = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""


def test_notices_match_with_their_whole_disclaimer_only():
    matcher = licenses.TemplateMatcher(licenses.TEMPLATES)
    notices = {"bsd-2-clause": (BSD, BSD_END), "bsd-3-clause": (BSD + BSD_THIRD, BSD_END), "mit-text": (MIT, MIT_END), "isc": (ISC, ISC_END)}
    for label, (terms, disclaimer) in notices.items():
        assert matcher.labels(licenses.split_words(terms + disclaimer)) == {label}
        # Made-up changes: the disclaimer is missing, or reworded.
        for changed in ("", disclaimer.replace("IN NO EVENT", "IN SOME EVENTS"), disclaimer.rstrip(".\n").rsplit(None, 1)[0]):
            assert matcher.labels(licenses.split_words(terms + changed)) == set()


# --- languages ------------------------------------------------------------------------------------

# Made-up languages: each has its own endings, related ones share their stems.
LANGUAGES = {"en": ("stra mok", "ing ed"), "de": ("stra mok", "ung ich"), "fr": ("velo ria", "eau oir"), "xx": ("qatu qino", "aqa iqi")}


def made_up_text(lang, rng, n=80):
    stems, endings = (part.split() for part in LANGUAGES[lang])
    return " ".join(rng.choice(stems) + rng.choice(endings) for _ in range(n))


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(lang, made_up_text(lang, rng)) for lang in LANGUAGES for _ in range(40)] + [(None, "x"), ("en", None), ("en", "12 !")]
    model = language_id.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert list(model.families.values()) == [("en", "de")[::-1], ("xx",), ("fr",)]
    held_out = [(lang, made_up_text(lang, rng, 30)) for lang in LANGUAGES for _ in range(10)]
    found = language_id.identify_languages(spark.createDataFrame(held_out, "lang string, text string"), model)
    assert found.where("lang = language.lang_pred AND language.score BETWEEN 0 AND 1").count() == len(held_out)
    odd = language_id.identify_languages(documents(spark, [None, "", "½ 12 !", "é"]), model).orderBy("doc_id").collect()
    assert [r.language.lang_pred == "und" for r in odd] == [True, True, True, False]
    assert language_id.identify_languages(odd_documents(spark, extra="score"), model).count() == len(ODD_ROWS)
    assert language_id.identify_languages(no_documents(spark), model).count() == 0


def test_copies_of_a_text_count_once_in_training(spark):
    text = {"en": "the weather is fine and the children walk home", "de": "das Wetter ist schön und die Kinder gehen heim"}
    copies = spark.range(20_000).selectExpr("'en' AS lang", f"'{text['en']}' AS text")
    others = spark.createDataFrame([("de", f"{text['de']} {i}") for i in range(40)], "lang string, text string")
    model = language_id.learn_languages(copies.unionByName(others))
    found = language_id.identify_languages(documents(spark, ["and the home is fine", "und das Wetter ist schön"]), model)
    assert [r.language.lang_pred for r in found.orderBy("doc_id").collect()] == ["en", "de"]


def test_without_labelled_rows_no_language_is_known(spark):
    model = language_id.learn_languages(no_documents(spark))
    found = language_id.identify_languages(documents(spark, ["some text", None]), model).collect()
    assert {tuple(r.language) for r in found} == {("und", 0.0)}
    assert language_id.identify_languages(no_documents(spark), model).count() == 0


def test_one_known_language_needs_no_machine(spark):
    model = language_id.learn_languages(spark.createDataFrame([("en", "some text")], "lang string, text string"))
    found = language_id.identify_languages(documents(spark, ["other"]), model).first().language
    assert (found.lang_pred, found.score) == ("en", 1.0)


# --- toxicity -------------------------------------------------------------------------------------


def clauses(text, insults=("blarg",)):
    count = toxicity.ToxicityModel(frozenset(insults), frozenset()).counter()
    return {name: n for name, n in zip(toxicity.CLAUSES.values(), count(text)) if n}


def test_clause_grammar():
    # "blarg" is an insult made up for the test.
    assert clauses("What a blarg.") == {"insult": 1}
    assert clauses("You are a blarg, a blarg!") == {"aimed insult": 1, "insult": 1}
    assert clauses("You are not a blarg. A blarg.") == {"denied insult": 1, "insult": 1}
    assert clauses("No blarg here") == {"denied insult": 1}
    assert clauses("It is not in any way at all blarg") == {"insult": 1}
    assert clauses("The witness wrote: what a blarg. Blarg") == {"reported insult": 1, "insult": 1}
    assert clauses("I will hurt you") == {"aimed threat": 1} and clauses("you, we will hurt") == {"threat": 1}
    assert clauses("nothing here") == clauses(None) == clauses("") == {}


def test_targets_that_follow_in_the_same_clause():
    # Threats and the insult "blarg" are made up for the test.
    assert clauses("We are going to kill them all") == clauses("Je tuerai ces gens") == {"aimed threat": 1}
    assert clauses("What a blarg you are") == {"aimed insult": 1}
    assert clauses("We will hurt, you see") == clauses("We will hurt. You see") == {"threat": 1}
    assert clauses("I will not kill you") == {"denied threat": 1}


def test_violent_verbs_threaten_only_with_intent():
    # Made-up sentences.
    told = "The nurse shot him a smile and beat them at chess. They shot the film, they beat them again."
    assert clauses(told) == clauses("They will come, someone stabbed her") == {}
    model = toxicity.ToxicityModel(frozenset(), frozenset())
    scores = [model.score(model.counter()(text)) for text in ("I will kill you", "I'll stab her", told, "I will not hurt you")]
    assert [score >= 0.5 for score in scores] == [True, True, False, False]


def test_toxicity_is_learned_from_labels(spark):
    rng = random.Random(6)
    # Insults made up for the test; "zorgling" and "zorgish" share a beginning.
    insults, words = ["blarg", "zorgling", "zorgish"], [f"{a}{b}" for a in ("ba", "ko", "lu") for b in ("dar", "fen", "gol", "hus")]

    def text(toxic, own=insults):
        found = [rng.choice(words) for _ in range(30)]
        for _ in range(2 * toxic):
            found.insert(rng.randrange(len(found)), rng.choice(own))
        return " ".join(found)

    marks = [int(i % 5 == 0) for i in range(300)]
    docs = documents(spark, [text(toxic) for toxic in marks])
    labels = spark.createDataFrame([*enumerate(marks), (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    assert "blarg" in model.insults and "zorg" in model.stems and not model.insults & set(words)
    # No label covers a threat; the last one is made up for the test.
    fresh = documents(spark, [text(0), text(1), text(1, ["zorgrim"]), "", None, text(0) + ". I will kill you"])
    scores = [r[0] for r in fresh.withColumn("s", toxicity.score_column("text", model)).orderBy("doc_id").select("s").collect()]
    assert [s >= 0.5 for s in scores] == [False, True, True, False, False, True]
    assert no_documents(spark).select(toxicity.score_column("text", model)).count() == 0


def test_toxicity_without_labels_knows_no_insults(spark):
    model = toxicity.learn_toxicity(odd_documents(spark), spark.createDataFrame([], "doc_id long, toxic int"))
    assert not model.insults
    scored = odd_documents(spark, extra="toxicity").withColumn("s", toxicity.score_column("text", model))
    assert scored.where("s < 0.5").count() == len(ODD_ROWS)


# --- URLs -----------------------------------------------------------------------------------------


def page(url, html=None):
    return (url, html)


def judged(spark, pages, **more):
    table = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, host string")
    return [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(table, **more).orderBy("page_id").collect()]


def test_longest_rule_wins(spark):
    assert judged(spark, [
        page("http://WWW.Example.com/en/1?x=/fr/"),
        page("https://m.example.com/en/1#top"),
        page("https://example.com/fr/1"),
        page("https://notexample.com/en/1"),
        page("https://a.net/es/"),
        page("https://example.com"),
        page("https://x.org/en/"),
        page("no address"),
        page(None),
    ]) == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("m.example.com", "/en/1", "example.com/en/", "block"),
        ("example.com", "/fr/1", "com/", "allow"),
        ("notexample.com", "/en/1", "com/", "allow"),
        ("a.net", "/es/", "net/es/", "block"),
        ("example.com", "", None, "allow"),
        ("x.org", "/en/", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]


def test_blocks_reach_aliases_but_not_allowed_ones(spark):
    pages = [
        page("https://mirror.org/a", '<link href="https://copy.org/b?x=1" rel="canonical">'),
        page("https://copy.org/b?x=1", "<META HTTP-EQUIV='refresh' content='0; URL=//shop.net/es/1'>"),
        page("https://shop.net/es/1"),
        page("https://shop.com/c", '<link rel=canonical href=https://shop.net/es/1>'),
        page("https://other.org/x/y", '<link rel="canonical" href="z">'),
        page("https://logged.org/"),
    ]
    redirects = spark.createDataFrame([("http://logged.org/", "http://mirror.org/a"), (None, "x")], "url string, to string")
    assert [v for *_, v in judged(spark, pages, redirects=redirects)] == ["block", "block", "block", "allow", "allow", "block"]


def test_pages_that_differ_in_their_query_are_no_aliases(spark):
    pages = [
        page("https://a.org/view.php?id=1&x=2#top", '<link rel="canonical" href="https://shop.net/es/1?from=a">'),
        page("http://A.org/view.php?id=1&x=2"),
        page("https://a.org/view.php?id=2"),
        page("https://a.org/view.php"),
        page("https://a.org/view.php?id=3", '<link rel="canonical" href="?id=1&amp;x=2">'),
        page("https://b.org?id=4", '<link rel="canonical" href="https://a.org/view.php?id=3">'),
        page("https://b.org?id=5"),
    ]
    assert [v for *_, v in judged(spark, pages)] == ["block", "block", "allow", "allow", "block", "block", "allow"]


def test_relative_addresses_are_completed(spark):
    pages = [(f"https://a.org{path}", f'<link rel="canonical" href="{to}">') for path, to in [("/x/y", "z"), ("/x/y", "/z"), ("", "z"), ("/x/?q", "z")]]
    table = spark.createDataFrame(pages, "url string, html string")
    assert [r.to for r in url_filter.alias_links(table).collect()] == ["https://a.org/x/z", "https://a.org/z", "https://a.org/z", "https://a.org/x/z"]


def test_equal_addresses_are_one_page(spark):
    pages = [
        page("https://a.org", '<link rel="canonical" href="https://shop.net/es/1">'),
        page("http://A.org/"),
        page("https://b.org/x/y/z", '<link rel="canonical" href="../q">'),
        page("https://b.org/x/q", '<link rel="canonical" href="https://a.org/./c/..">'),
        page("https://c.org/", '<!-- <link rel="canonical" href="https://a.org"> --> text'),
    ]
    assert [v for *_, v in judged(spark, pages)] == ["block", "block", "block", "block", "allow"]


def test_dot_segments_are_resolved(spark):
    paths = {"": "/", "/": "/", "/a/./b": "/a/b", "/a/../b": "/b", "/../../a/": "/a/", "/a/b/..": "/a/", "/a/.": "/a/", "/a/..": "/", "/.well/x..y": "/.well/x..y"}
    table = spark.createDataFrame(list(paths.items()), "path string, expected string")
    found = {r.path: r.found for r in table.withColumn("found", url_filter.resolved(F.col("path"))).collect()}
    assert found == paths


def test_verdicts_equal_brute_force_on_random_links(spark):
    rng = random.Random(11)
    urls = [f"https://{host}/{path}/{i % 4}" for i, (host, path) in enumerate([(rng.choice(["a.org", "b.com", "c.net", "d.example.com"]), rng.choice(["en", "es", "fr"])) for _ in range(60)])]
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(25)]
    group = {u: {u} for u in urls}
    for a, b in links:
        merged = group[a] | group[b]
        group |= dict.fromkeys(merged, merged)

    def rule(url):
        host, path = url.split("://")[1].split("/", 1)
        fits = [r for r in url_filter.DEFAULT_RULES if f".{host}".endswith(f".{r.host}") and f"/{path}".startswith(r.path)]
        return max(fits, key=lambda r: len(r.name), default=None)

    expected = []
    for url in urls:
        found = rule(url)
        blocked = any(rule(u) and rule(u).verdict == "block" for u in group[url])
        expected.append(found.verdict if found else "block" if blocked else "allow")
    redirects = spark.createDataFrame(links, "url string, to string")
    assert [v for *_, v in judged(spark, [page(u) for u in urls], redirects=redirects)] == expected


def test_no_pages(spark):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_urls(table).select(F.count("*")).first()[0] == 0
