"""Operators on single texts against plain versions. All texts are made up for the tests."""

import os
import random
import re
import time

import numpy as np
import pytest

from playmart.llm import decontaminate, fingerprints, html_extract, jaccard_join, pii, sharding, suffix_sort, toxicity
from playmart.llm.bpe import ChunkEncoder

ODD = ["", "  ", "a", "Straße İstanbul ΣΑΣ", "été x́ y", "don't I'll x's", "<|endoftext|> a<|startoftext|>b <|end",
       "\x1c\x1da\x85b", "a" * 3000 + " b", "é" * 2000, "日本語のテキスト " * 200, "x 123 4.5 ½", None]


def test_encoding_equals_the_library():
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        text = f.read()
    library, encoder = Tokenizer.from_str(text), ChunkEncoder(text, chunk_bits=4, words=50, chunks=20)
    rng = random.Random(3)
    words = ["thing", "Words,", "élan", "(x)", "\n", "\t ", "over", "a-b"]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randrange(300))) for _ in range(40)]
    for _ in range(2):  # the second time from memory
        for text, ids in zip(texts, encoder.encode(texts)):
            expected = library.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == expected
            assert encoder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_suffixes_in_order():
    rng = np.random.default_rng(5)
    for case in range(200):
        text = np.append(rng.integers(1, [3, 5, 250][case % 3], rng.integers(1, 80)), 0).astype(np.int16)
        expected = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_sort.sort_suffixes(text, 100, memory=[64, 1 << 20][case % 2]).tolist() == expected


def test_benchmark_passages():
    item = "One two three four five six seven eight nine ten eleven"
    scanner = decontaminate.Scanner(decontaminate.item_windows([(7, item), (12, "short item"), (9, None)], 10))
    text = "x, ONE two-three four five six; seven eight nine ten! y"
    n_words, n_hit, items, spans = scanner.scan(text)
    assert (n_words, n_hit, items) == (12, 10, ["7"])
    assert [text[s["start"]:s["end"]] for s in spans] == ["ONE two-three four five six; seven eight nine ten"]
    assert scanner.scan("a short item here")[1:3] == (2, ["12"])
    assert scanner.scan("one two three four five six seven eight nine x ten")[1] == 0
    assert scanner.scan(None) == scanner.scan("") == (0, 0, [], [])


def test_surrogates_keep_format_and_identity():
    s = pii.Surrogates(b"key")
    text = "Mail Ann.Lee1@example.com or ann.lee1@example.com, +1 (269) 555-3296, 4111 1111 1111 1111, 10.2.3.4"
    new, found = s.replace(text)
    assert [e["kind"] for e in found] == ["email", "email", "phone", "card", "ip"]
    assert found[0]["surrogate"].lower() == found[1]["surrogate"].lower() != "ann.lee1@example.com"
    assert all(new[e["start"]:].startswith(e["surrogate"]) and len(e["surrogate"]) == len(e["original"])
               for e in found[:4])
    card = found[3]["surrogate"].replace(" ", "")
    assert pii.luhn_digit(card[:-1]) == card[-1]
    assert len({s.index(i, 1000, "t") for i in range(1000)}) == 1000
    assert all(s.index(i, 1000, "t") != i for i in range(1000))
    assert s.replace("Mrs. Karen Smith met Иван Петров")[0].split()[1] in pii.GIVEN_NAMES["f"]
    assert s.replace("plain words only.") == ("plain words only.", [])
    assert s.replace(None) == (None, []) and s.replace("") == ("", [])


# Made-up numbers in the formats of several countries.
PHONES = ["(555)123-4567", "5551234567", "555-123-4567", "+1 (269) 555-3296", "1-555-123-4567", "06 12 34 56 78",
          "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "01.23.45.67.89", "+34 612 34 56 78", "612 34 56 78", "030/1234567",
          "(030) 1234567", "+49 30 1234567", "+49 (0)30 123456-78", "020 7946 0958", "+44 20 7946 0958", "8 (912) 345-67-89",
          "98765 43210", "138 1234 5678", "12 34 56 78", "+390612345678", "0171 1234567", "555-1234"]


@pytest.mark.parametrize("number", PHONES)
def test_phone_numbers_of_many_countries(number):
    s = pii.Surrogates(b"key")
    new, found = s.replace(f"Call {number}, or 5 of 12 people on 01/02/2023 10:30.")
    assert [(e["kind"], e["original"]) for e in found] == [("phone", number)]
    assert found[0]["surrogate"] != number and [c.isdigit() for c in found[0]["surrogate"]] == [c.isdigit() for c in number]
    assert new.endswith(", or 5 of 12 people on 01/02/2023 10:30.")


def test_one_phone_number_in_two_notations():
    s = pii.Surrogates(b"key")
    (_, a), (_, b) = s.replace("+33 6 12 34 56 78"), s.replace("06 12 34 56 78")
    assert a[0]["surrogate"][:4] == "+33 " and a[0]["surrogate"][4:] == b[0]["surrogate"][1:]
    pair = s.replace("030 1234567 030 7654321 or 06 12 34 56 78 06 12 34 56 79")[1]
    assert [e["original"] for e in pair] == ["030 1234567", "030 7654321", "06 12 34 56 78", "06 12 34 56 79"]
    plain = "2023-01-02 10:30:00, 0.12345678, 10 20 30 40 50, 1990-1995, std::move"
    assert s.replace(plain) == (plain, [])


# Made-up persons, addresses and numbers.
@pytest.mark.parametrize("before,value,after,kind", [
    ("Yesterday ", "Emily Clark", " met nobody.", "name"), ("I saw ", "José García", " there.", "name"),
    ("Frau ", "Maria Schneider", " kam.", "name"), ("Ask Dr. ", "Weber", " about it.", "name"),
    ("Then ", "Kevin O'Neill", " left.", "name"), ("My name is ", "Torvald Quist", ".", "name"),
    ("Dear ", "Ilse Brandvold", ",", "name"), ("", "Oriel Tamsin", " said no.", "name"),
    ("He lives at ", "42 Maple Street", ".", "address"), ("at ", "7 Oak Hill Road, Springfield, IL 62704", " now", "address"),
    ("in der ", "Lindenstraße 12", " wohnt", "address"), ("au ", "12 rue de la Paix", ", dit-il", "address"),
    ("She was born on ", "03/14/1985", ".", "birth"), ("Date of birth: ", "1985-03-14", ".", "birth"),
    ("born ", "14 March 1985", " in", "birth"), ("geboren am ", "14.03.1985", ".", "birth"),
    ("Passport number ", "X12345678", " expired.", "document"), ("driver's license no. ", "D123-4567", ".", "document"),
    ("Write to ", "bob@bobsmith.com", " soon.", "email")])
def test_personal_data_in_context(before, value, after, kind):
    s = pii.Surrogates(b"key")
    new, found = s.replace(before + value + after)
    assert [(e["kind"], e["original"]) for e in found] == [(kind, value)]
    assert new.startswith(before) and new.endswith(after) and not set(value.split()) & set(found[0]["surrogate"].split()) - {
        "Street", "Road,", "IL", "rue", "de", "la", "March"}
    assert "bobsmith" not in new


def test_what_is_no_personal_data_stays():
    s = pii.Surrogates(b"key")
    for text in ("Order 5551234567 was sent.", "order number: 5551234567", "Invoice no. 2345678901 is due.", "Dear Customer Service,",
                 "He met New York City fans.", "Licensed under the Apache License, Version 2.0.", "The The The said so.",
                 "Founded on 03/14/1985.", "Passport Control is open.", "We sold 12 Big Red Apples"):
        assert s.replace(text) == (text, [])
    dates = [s.replace(f"born {y}-02-{d:02d}")[0][5:] for y in range(1960, 1990) for d in range(1, 29)]
    assert len(set(dates)) == len(dates) and all(d.startswith("19") for d in dates)


def test_ipv6_addresses():
    s = pii.Surrogates(b"key")
    for text in ("2001:db8::8a2e:370:7334", "2001:0DB8:0000:0000:0000:8A2E:0370:7334", "fe80::1", "1:2:3:4:5:6:7:8"):
        new, found = s.replace(f"from [{text}]:443, {text}: at 12:30:45")
        assert [(e["kind"], e["original"]) for e in found] == [("ipv6", text)] * 2
        assert len(found[0]["surrogate"]) == len(text) and found[0]["surrogate"] == found[1]["surrogate"] != text
        assert new.endswith(": at 12:30:45")
    mapped = s.replace("::ffff:0102:0304")[0]
    assert mapped.startswith("::ffff:") and len(mapped) == 16 and mapped != "::ffff:0102:0304"
    assert s.replace("::1 and a::b") == ("::1 and a::b", [])


def test_page_text():
    model = html_extract.TreeModel({})
    page = ("<html><head><title>t</title></head><body><nav><a href=x>menu</a></nav><div class='cookie notice'>ok?</div>"
            "<article><h1>Head &amp; more</h1><p>One\n two<br>three<p>Four <b>five</b><form>sign up</form>"
            "<div class=comments><p>first!</p></div></article><aside>side</aside><footer>end</footer><script>x<p></script>")
    assert model.main_text(page) == "Head & more\nOne two three\nFour five"
    assert model.main_text(None) == model.main_text("") == model.main_text("<p") == ""


def bare(page):
    """The page without any name that tells its parts."""
    page = re.sub(r' (?:class|id|role)=("[^"]*"|\w+)', "", page)
    return re.sub(r"<(/?)(?:article|main|nav|aside|header|footer|section)\b", r"<\1div", page)


def made_up_page(rng):
    """A page and its article. All words are made up for the test."""
    sentence = lambda: " ".join(rng.choices(["orin", "tas", "velu", "and", "mirel"], k=rng.randrange(6, 20))).capitalize() + "."
    title = " ".join(rng.choices(["Orin", "tas", "velu"], k=5))
    blocks = [" ".join(sentence() for _ in range(rng.randrange(1, 6))) for _ in range(rng.randrange(2, 8))]
    menu = "".join(f"<li><a href=/{i}>tas {i}</a></li>" for i in range(6))
    page = (f"<html><head><title>{title}</title></head><body><nav><ul>{menu}</ul></nav><div class=ad>Buy velu tas now.</div>"
            f"<article><h1>{title}</h1>{''.join(f'<p>{b}</p>' for b in blocks)}</article><footer>&copy; orin tas</footer></body>")
    return page, "\n".join([title, *blocks])


def test_article_is_found_without_names():
    rng = random.Random(8)
    model_counts = {}
    for (mark, label), n in html_extract.count_labels(made_up_page(rng)[0] for _ in range(100)).items():
        model_counts.setdefault(mark, [0, 0])[label] += n
    model = html_extract.TreeModel(model_counts)
    pages = [made_up_page(rng) for _ in range(50)]
    assert all(model.main_text(page) == text for page, text in pages)
    assert all(model.main_text(bare(page)) == text for page, text in pages)
    # Nothing learned, nothing found.
    assert not any(html_extract.TreeModel({}).main_text(bare(page)) for page, _ in pages)

    page, text = pages[0]
    assert model.main_text(page.replace("</head>", "")) == text
    extra = ("<section class='related-work'><h2>Related work</h2><p>Velu tas orin, and mirel tas. Orin velu and tas.</p></section>"
             "<div class='related-posts'><ul><li><a href=x>Tas velu</a></li></ul></div>"
             "<div class='comment-list'><p>Tas orin velu and mirel. So orin!</p></div></article>")
    assert model.main_text(page.replace("</article>", extra)) == (
        text + "\nRelated work\nVelu tas orin, and mirel tas. Orin velu and tas.")


@pytest.mark.parametrize("part", ['<p title="', "<b><p></p>", "</x><div>", "<b></i>", "<!x", "</", "<a b='", "<p ="])
def test_broken_pages_take_linear_time(part):
    started = time.process_time()
    html_extract.TreeModel({}).main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - started < 10


def test_marginals_equal_enumeration():
    model = html_extract.TreeModel({"node": (35, 45), "div 1 0 prose blocks": (30, 5), "p 1 0 prose leaf": (5, 40),
                                    "pair:0": (50, 9), "pair:1": (4, 60)})
    page = html_extract.Page("<div>a<p>b</p><div class=post><p>c</p></div></div><p>d</p>")
    n, weights, total = len(page.parent), np.zeros(len(page.parent)), 0.0
    for case in range(2 ** n):
        state = [case >> i & 1 for i in range(n)]
        w = np.exp(sum(model.odds(page, i) for i in range(n) if state[i]))
        w *= np.prod([model.pairs[state[page.parent[i]]][state[i]] for i in range(1, n)])
        weights, total = weights + w * np.array(state), total + w
    assert np.allclose(model.marginals(page), weights / total)


def test_region_links_connect_all_near_sets():
    rng = np.random.default_rng(2)
    for _ in range(30):
        base = [rng.choice(10 ** 6, 60, replace=False) for _ in range(3)]
        sets = [np.unique(np.where(rng.random(60) < rng.choice([0.02, 0.1, 0.2]), rng.integers(0, 10 ** 6, 60),
                                   base[rng.integers(3)])).astype(np.uint64) for _ in range(40)]

        def groups(links):
            label = list(range(40))
            for a, b in links:
                label = [label[a] if x == label[b] else x for x in label]
            return {frozenset(i for i in range(40) if label[i] == x) for x in label}

        near = [(i, j) for i in range(40) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j]))
                >= 80 * len(np.union1d(sets[i], sets[j]))]
        assert groups(jaccard_join.join_region(np.arange(40), sets, 80)) == groups(near)


def test_slots_are_shared_evenly_and_stay():
    shards = [f"s{i}" for i in range(10)]
    table = sharding.fill_table(shards, 1009)
    assert set(np.bincount(table)) <= {100, 101}
    fewer = sharding.fill_table(shards[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.2 * 1009
    with pytest.raises(ValueError):
        sharding.fill_table(shards, 1000)


def test_boosting_and_calibration():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.7)).astype(float)
    model = toxicity.boost(x[:1000], y[:1000])
    assert ((model.raw(x[1000:]) > 0) == y[1000:]).mean() > 0.95
    knots, values = toxicity.isotonic(np.array([1.0, 2, 3, 4]), np.array([0.0, 1, 0, 1]))
    assert values.tolist() == [0, 0, 0.5, 0.5, 1, 1] and (np.diff(knots) >= 0).all()
