"""Training-data operators against plain versions, round trips and odd rows (all rows are made up here)."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderloom.llm import decontamination, license_scan, line_quality, near_copies, packing, warc
from orderloom.llm.html_blocks import split_blocks
from orderloom.llm.language import ByteNetwork, identify_languages, windows_of
from orderloom.llm.main_text import Reader, train_labeller
from orderloom.llm.texts import training_sample
from orderloom.llm.token_counts import TokenCounter
from orderloom.llm.url_filter import RULES, SOFT_TERMS, STRICT_TERMS, UrlJudge
from orderloom.session import scratch_path

DOCS = "doc_id long, text string, lang string, node string, verdict int"  # the last two clash with inner names
ODD_TEXTS = [None, "", "  \n\t", "one", "a b", "<|endoftext|> x", "ΟΔΟΣ Σ İ ﬁ é", "aaaa aaaaaaa", "12345 ½ 日本語", "x" * 3000]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "n", 1) for i, t in enumerate(texts)], DOCS)


def tokenizer_file(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library():
    path = tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    texts = [*(t or "" for t in ODD_TEXTS), "the" * 30_000, "".join(random.Random(3).choices("etaoin", k=300_000)) + "--" * 900 + "a b"]
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert counter.count([t.encode() for t in texts]) == want


def test_packing_places_every_token_once(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    texts = [*ODD_TEXTS, *("word " * n for n in (5, 700, 2500, 340, 341)), "a" + " " * 2_000_000 + "b", "x\n" + "\t" * 12_000 + "<|endoftext|>  "]
    rows = packing.pack_documents(docs(spark, texts), path).collect()
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == i)
        assert [p[0] for p in pieces] == list(range(len(pieces))) and sum(p[2] for p in pieces) == len(ids)
        assert all(zlib.crc32(ids[start:start + n].tobytes()) == crc for _, start, n, crc in pieces)
    bins = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == bins.get(r["sequence_id"], 0)
        bins[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(bins.values()) <= 1024
    assert packing.pack_documents(docs(spark, texts).limit(0), path).count() == 0


def test_smallest_piece_gives_way_to_two_that_fit_better():
    plan = packing.fill_plan({6: 1, 3: 1, 2: 2}, 10)
    assert plan[0] == ([6, 2, 2], 1)


def test_passages_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(100):
        letters = "abc"[:rng.randint(1, 3)]
        text = lambda n: " ".join(rng.choice(letters) for _ in range(rng.randint(0, n)))
        items, texts = [(str(i), text(9)) for i in range(4)], [text(25) for _ in range(4)]
        found = decontamination.search([t.encode() for t in texts], decontamination.Benchmark([(i, t.encode()) for i, t in items], 4))
        for t, row in zip(texts, found, strict=True):
            words, hit, names = t.split(), set(), set()
            for name, item in items:
                w = item.split()
                k = min(4, len(w))
                for i in range(len(w) - k + 1 if k else 0):
                    for j in range(len(words) - k + 1):
                        if words[j:j + k] == w[i:i + k]:
                            hit |= set(range(j, j + k))
                            names.add(name)
            assert (sum(row[1][1::2]) - sum(row[1][::2]), row[4]) == (len(hit), sorted(names))


def plain_groups(texts):
    """The smallest number in the group of each text, by comparing all pairs of word-pair sets."""
    sets = [{tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    return dict(enumerate(group))


def test_near_copies_equal_a_plain_comparison(spark):
    rng = random.Random(1)
    base = [f"w{i}" for i in range(60)]
    texts = [*ODD_TEXTS]
    for _ in range(60):  # one large group of changed copies, some of them linked only through others
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(60)] = f"x{rng.random()}"
        texts.append(" ".join(copy))
    rows = near_copies.group_near_copies(docs(spark, texts), 2, 80).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_groups(texts)


def test_pages_with_a_shared_template_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "COMMON", 20)
    rng = random.Random(6)
    template, texts = [f"t{i}" for i in range(100)], []
    for i in range(260):
        own = [f"o{i}_{k}" for k in range(rng.choice([5, 11, 14, 20, 40]))]
        if texts and i % 4 == 0:  # a changed copy of an earlier page
            own = [w for w in rng.choice(texts).split() if w[0] == "o"]
            own[rng.randrange(len(own))] = "x"
        texts.append(" ".join(template[rng.choice([0, 0, 3]):] + own))
    rows = near_copies.group_near_copies(docs(spark, texts), 2, 80).collect()
    groups = plain_groups(texts)
    assert {r["doc_id"]: r["component_id"] for r in rows} == groups and len(set(groups.values())) > 60


def test_archives_round_trip_from_any_split(spark):
    pages = spark.createDataFrame([(1, "http://a/\r\nb", "same"), (2, None, "same"), (3, "u", None), (4, "u", "é" * 5000), (None, "u", "z")],
                                  "page_id long, url string, html string")
    for split in (50, 1 << 20):
        rows = {r["page_id"]: r for r in warc.archive_pages(pages, scratch_path(spark, "warc"), split).collect()}
        assert len(rows) == 5
        assert (rows[1]["record_type"], rows[1]["refers_to"], rows[1]["payload_bytes"]) == ("revisit", 2, 4)
        assert rows[3]["payload_digest"] == warc.digest(b"") and rows[4]["payload_bytes"] == 10000


def test_url_rules_and_terms():
    judge = UrlJudge(RULES, STRICT_TERMS, SOFT_TERMS, 2).judge
    assert judge(None) == ("", "", None, "allow")
    assert judge("http://WWW.example.com/en/1?q")[2:] == ("www.example.com/en/", "allow")
    assert judge("http://m.example.com/en/1")[2:] == ("example.com/en/", "block")
    assert judge("http://cheap-pills.org/")[3] == judge("http://a.org/casino")[3] == "block"
    assert judge("http://cheapside.org/free")[3] == "allow"


def test_url_terms_count_in_every_part():
    judge = UrlJudge(RULES, STRICT_TERMS, SOFT_TERMS, 2).judge
    assert judge("https://a.example.org/go?site=CASINO") == ("a.example.org", "/go", None, "block")
    assert judge("https://a.example.org/go#free-pills")[3] == judge("https://free.example.org/go?q=pills")[3] == "block"
    assert judge("casino.example.org/xxx") == ("", "", None, "block")
    assert judge("a.example.org/go?q=1")[3] == judge("")[3] == "allow"


def test_line_field_parts_prose_from_symbols():
    good = "The people of the town read long letters.\nThey liked them a lot."
    bad = "A### b$$$ c%%% d***\nE### f$$$ g%%% h***"
    read = [(line_quality.document_lines(t.encode())[1], label) for t, label in ((good, 1), (bad, 0))]
    field = line_quality.fit_line_field([(x, [y] * len(x)) for x, y in read] * 5)
    assert [field.decode(x) for x, _ in read] == [[1, 1], [0, 0]] and field.decode([]) == []
    assert line_quality.judge(None, field, 50, 0.5)[5:] == (True, 0.0, False)
    assert line_quality.repeated_window_words(b"a b c a b c".split()) == 6


def test_byte_network_learns_two_scripts():
    texts = [b"the cat and the dog " * 20, "über die Brücke für Öl ".encode() * 20]
    network = ByteNetwork(["a", "b"])
    windows, owner = windows_of(texts * 20, network.length)
    network.fit(windows, owner % 2)
    assert [x[0] for x in network.identify([*texts, None, b"123"])] == ["a", "b", "und", "und"]


def test_many_languages_and_long_training_texts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(words, k=30)), f"l{k}", "n", 1)
            for k in range(300) for words in [[f"{chr(97 + k % 26)}{chr(97 + k // 26)}{c}" for c in "aeiou"]] for i in range(12 * k, 12 * k + 12)]
    found = identify_languages(docs(spark, []).union(spark.createDataFrame(rows, DOCS))).collect()
    assert len(found) == len(rows) and sum(r["lang_pred"] == f"l{r['doc_id'] // 12}" for r in found) > 0.8 * len(rows)
    long = [(i, ["the cat and the dog ", "über die Brücke für Öl "][i % 2] * 1500, ["en", "de"][i % 2], "n", 1) for i in range(40)]
    odd = [(90, "½ ² ① 12", "en", "n", 1), (91, None, "fr", "n", 1), (92, "", None, "n", 1), (93, "5 6", "xx", "n", 1)]
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(spark.createDataFrame(long + odd, DOCS)).collect()}
    assert found == {r[0]: r[2] for r in long} | dict.fromkeys((90, 91, 92, 93), "und")


def test_copies_do_not_fill_a_training_sample(spark):
    rows = [(f"text {i}", "a") for i in range(60)] + [(f"copied {i % 3}", "a") for i in range(3000)] + [("text 1", "b")] * 50
    drawn = training_sample(spark.createDataFrame(rows, "text string, lang string"), "lang", 20, 100).collect()
    assert len(drawn) == len(set(drawn)) == 21 and sum(r["lang"] == "b" for r in drawn) == 1


@pytest.fixture(scope="module")
def labeller():
    rng = random.Random(7)
    words = ["".join(rng.choices("abdeilmnorst", k=rng.randint(2, 9))) for _ in range(2000)]
    return train_labeller([" ".join(rng.choices(words, k=200)) + "." for _ in range(200)])


def main_text(labeller, page):
    blocks, reader = split_blocks(page), Reader()
    keep = labeller.label([[reader.vector(b) for b in blocks], []])
    assert len(keep[1]) == 0
    return " ".join(b.text for b, k in zip(blocks, keep[0], strict=True) if k)


STORY = [f"The river rose slowly during the night, and by morning field {i} was under water again, as it had been in spring." for i in range(4)]
HEAD = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"


@pytest.mark.parametrize("page", [
    "<title>t</title><nav>{menu}</nav><article><h1>Flood</h1>{story}</article><footer>&copy; us</footer><script>var x='<p>no'</script>",
    "<html><body><nav>{menu}</nav><table><tr><td><h1>Flood</h1>{story}</td></tr></table></body></html>",
    "<html><body><div><div>{menu}</div><div><h1>Flood</h1>{story}</div><div class=footer>Copyright us</div></div></body></html>",
    "<html><body><main><h1>Flood</h1>{story}<section id=comments><h2>Comments</h2><div class=comment><p>Nice</p></div></section></main></body></html>",
    "<html><body><article><h1>Flood</h1><aside class=related><h3>More</h3><a href=x>Other story</a></aside>{story}</article></body></html>",
])
def test_main_text_of_a_page(labeller, page):
    html = page.format(menu=HEAD, story="".join(f"<p>{p}" for p in STORY))
    assert main_text(labeller, html) == " ".join(["Flood", *STORY])


def test_a_null_page_has_no_blocks():
    assert split_blocks(None) == []


@pytest.mark.parametrize(("markup", "text"), [
    ('<svg class="icon"/>', ""), ('<svg class="icon">', ""), ("<svg><svg><text>No</text></svg><text>no</text></svg>", ""),
    ("<math/>", ""), ("<math>", ""), ("<math><mi>x</mi><mo>=</mo><mn>1</mn></math>", "x=1"),
    ('<object data="a"/>', ""), ('<object data="a">', ""), ('<object data="a">A map</object>', "A map"),
    ("<noscript/>", ""), ("<noscript>", ""), ("<noscript>no</noscript>", ""),
    ("<template/>", ""), ("<template>", ""), ("<template><p>no</template>", ""), ("<iframe src='a'/>", ""), ("<iframe>no</iframe>", "")])
def test_text_behind_embedded_elements_is_kept(markup, text):
    name = markup[1:].split(">")[0].split()[0].strip("/")
    for rest in ("", f"<{name}></{name}>"):
        blocks = split_blocks(f"<article><p>First. {markup} More.<p>Second.{rest}</article><p>Last.")
        assert " ".join(b.text for b in blocks) == " ".join(f"First. {text} More. Second. Last.".split())


def test_quotes_open_values_only_behind_an_equals_sign():
    page = """<p title=it's>One</p><p>Two's</p><p class = 'a>b' id="c>d">Three</p><p title="open>Four</p>"""
    assert [b.text for b in split_blocks(page)] == ["One", "Two's", "Three", "Four"]


def test_licences_are_found_with_small_changes():
    scanner = license_scan.LicenseScanner(license_scan.LICENSES, 0.8)
    text = "Intro words. " + license_scan.LICENSES["MIT"].replace("free of charge", "at no cost") + " The end."
    assert [x[0] for x in scanner.scan(text.encode())] == ["MIT"]
    assert scanner.scan(b"Released under the MIT License.")[0][:2] == ("MIT (notice)", 1.0)
    assert scanner.scan(None) == scanner.scan(b"no such thing") == []


def test_every_copy_of_a_repeated_licence_is_found():
    scanner = license_scan.LicenseScanner(license_scan.LICENSES, 0.8)
    notice = "Released under the MIT License."
    two = scanner.scan(f"Intro. {notice} Some words. {notice} More words.".encode())
    assert two == [("MIT (notice)", 1.0, 1, 5), ("MIT (notice)", 1.0, 8, 12)]
    mit = license_scan.LICENSES["MIT"]
    changed = mit.replace("free of charge", "at no cost").replace("Permission is", "Leave is")
    for copies in ([mit] * 40, [changed, mit, changed], [notice] * 300):
        found = scanner.scan(f"Third parties: {' '.join(copies)} The end.".encode())
        assert [x[0] for x in found] == ["MIT (notice)" if copies[0] == notice else "MIT"] * len(copies)
        assert [x[1] == 1.0 for x in found] == [c != changed for c in copies]
        assert all(a[3] < b[2] for a, b in zip(found, found[1:], strict=False))


def test_each_licence_is_told_from_its_relatives():
    scanner = license_scan.LicenseScanner(license_scan.LICENSES, 0.8)
    for name, text in license_scan.LICENSES.items():
        assert [x[:2] for x in scanner.scan(f"Some words. {text} More of them.".encode())] == [(name, 1.0)]
    gpl = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License
    as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""
    assert [x[0] for x in scanner.scan(gpl.encode())] == ["GPL-2.0-or-later"]
    bsd = license_scan.LICENSES["BSD-3-Clause"].replace("the copyright holder", "Some Company")
    assert [x[0] for x in scanner.scan(bsd.encode())] == ["BSD-3-Clause"]
    both = scanner.scan(b"Released under the MIT License. Licensed under the Apache License, Version 2.0.")
    assert [x[0] for x in both] == ["MIT (notice)", "Apache-2.0 (notice)"]
