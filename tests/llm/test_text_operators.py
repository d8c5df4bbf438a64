"""Small, made-up texts: nulls, empty and long texts, repeated rows, empty tables."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowstats.llm import (
    decontamination, fingerprints, fixity, language_id, near_duplicates, packing, private_data,
    secret_scan, token_files)
from flowstats.llm.main_text import extract, main_text
from flowstats.llm.tokens import append_id, encoder

ODD = ["", None, " ", "  a   b \n c\t\n", "\n x", "x  ", "<|endoftext|> é, 字 字", "can't 've 's",
       "×, ÷. é, a,,b—, x.\n\n y:\nz é\n é", "word " * 3000, "word " * 3000,
       "a\n\nb", "x\n\n\n\ny", "a \nb", "a\r\nb\n", "\nb\nc", "é\nb\u00a0\nc"]


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=4)) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_pieces_encode_as_whole_texts(tokenizer, name):
    path = tokenizer.replace("byte_bpe_50k", name)
    draw = random.Random(3)
    parts = ["<|endoftext|>", "<|startoftext|>", "<|", "|>", "a", "Word", " ", "\n", ".", "é", "字", "7", "'s", ", "]
    texts = ODD + ["".join(draw.choices(parts, k=12)) for _ in range(2000)]
    ids, ends = append_id(*encoder(path).encode(pa.array(texts)), 7)
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        whole = library.encode(text or "", add_special_tokens=False).ids
        assert ids[ends[i]: ends[i + 1]].tolist() == whole + [7], text


def test_token_files_return_what_was_written(spark, table, tokenizer, scratch):
    docs = table([(i * 3, t) for i, t in enumerate(ODD)] + [(None, "no id"), (3, None)])
    files = token_files.write_token_files(docs, scratch + "/t", tokenizer, 7)
    rows = sorted(token_files.read_token_files(files, with_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([r.doc_id for r in docs.collect()],
                                              key=lambda d: -1 if d is None else d)
    assert [r.start for r in rows] == [0, *itertools.accumulate(r.n_tokens for r in rows)][:-1]
    reader = token_files.FrameReader(files.first().path)
    place = int(reader.places([reader.doc_id(len(reader.docs) - 1)])[0])
    assert len(reader.ids(place)) == 4 * reader.docs[place, 2]


def test_packing_fills_sequences_without_gaps(table, tokenizer):
    docs = table([(i, t) for i, t in enumerate(ODD)])
    rows = packing.pack(docs, tokenizer, capacity=64).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [0, *itertools.accumulate(n for _, n in places)][:-1]
        assert sum(n for _, n in places) <= 64
    assert packing.pack(docs.limit(0), tokenizer).count() == 0


def test_best_fit_is_close_to_the_lower_bound():
    counts = np.append(0, np.random.default_rng(1).integers(0, 50, 256))
    runs = packing.best_fit(counts)
    total = (counts * np.arange(257)).sum() / 256
    sequences = max(first + counts[n] - rank for n, rank, first, _ in runs.tolist() if first >= 0)
    assert runs[:, 2].max() < 1.02 * total + 1 and sequences > 0


def test_near_duplicates_match_all_pairs(table):
    base = [words(i, 40) for i in range(6)]
    texts = [" ".join(w[:k] + ["new"] + w[k:]) for w in base for k in range(0, 40, 7)]
    texts += [" ".join(base[0]), " ".join(base[0]).upper(), "one", "ONE", "", None, "one two"]
    docs = table([(i, t) for i, t in enumerate(texts)])
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group[i] = group[j] = min(group[i], group[j])
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, width=2).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    kept = near_duplicates.keep_one(docs.union(docs), width=2)
    assert kept.filter("text <> ''").count() == len({g for g, s in zip(group, sets) if s})


def test_contamination_finds_exact_passages_only(table):
    item, other = words(50, 14), words(51, 60)
    texts = [" ".join(other[:9] + item[2:12] + other[9:]), " ".join(item[:9]), "Tiny, ITEM!", None, ""]
    items = table([(1, " ".join(item)), (2, "tiny item"), (3, None), (4, "...")],
                  "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.contamination(
        table(list(enumerate(texts))), items).collect()}
    assert [rows[i].n_hit for i in range(5)] == [10, 0, 2, 0, 0]
    assert rows[2].items_sha256 == hashlib.sha256(b"2").hexdigest()
    left = decontamination.without_passages(table(list(enumerate(texts))), items)
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4]


def test_secrets_are_found_where_they_stand(table):
    # Made-up credentials.
    key = "q7Zp2LkX9vTn4RbWc8MdY5sHg3JfUa6E"
    texts = ["é Secret: 'abcdefgh12' AKIA" + "B" * 12, "token=secret:abcdefgh", "f" * 40, None, key]
    rows = {r.doc_id: r for r in secret_scan.secrets(table(list(enumerate(texts)))).collect()}
    assert rows[0].spans == "assign:2:21,access:23:39" and rows[1].spans == ""
    assert rows[2].spans == "hex:0:40" and rows[3].spans == "" and rows[4].spans == "random:0:32"


def test_random_strings_with_separators_are_found(table):
    # Made-up credentials: base 64 in both alphabets, and a token with a prefix.
    draw = random.Random(4)
    plain = [chr(c) for c in (*range(65, 91), *range(97, 123), *range(48, 58))]
    keys = ["".join(draw.sample(plain, 19)) + mark + "".join(draw.sample(plain, 20)) for mark in "/-_" * 8]
    keys.append("ghp_" + "".join(draw.sample(plain, 36)))
    names = ["/usr/share/common/licenses", "a_rather_long_variable_name=", "Donaudampfschifffahrt",
             "well-known-state-of-the-art", "-" * 40, "https://example.com/wiki/Main_Page/History2"]
    rows = {r.doc_id: r.spans for r in secret_scan.secrets(table(list(enumerate(keys + names)))).collect()}
    assert [rows[i] for i in range(len(keys))] == [f"random:0:{len(k)}" for k in keys]
    assert {rows[len(keys) + i] for i in range(len(names))} == {""}


def test_surrogates_keep_form_and_identity(table):
    # Made-up people and numbers.
    text = "Anna Berg, +1 (202) 555-0143, a.berg@mail.example.com, 10.1.2.33; call +1 202 555 0143"
    docs = table([(1, text), (2, "a.berg@mail.example.com"), (3, None), (4, "plain")])
    rows = {r.doc_id: r.text for r in private_data.pseudonymise(docs, "key").collect()}
    assert rows[3] is None and rows[4] == "plain"
    name, phone, mail, rest = rows[1].split(", ", 3)
    assert name.split()[0] in private_data.FEMALE and mail == rows[2] != "a.berg@mail.example.com"
    assert re.fullmatch(r"\+\d \(\d{3}\) \d{3}-\d{4}", phone) and phone != "+1 (202) 555-0143"
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", rest.split("call ")[1])


def test_full_names_get_distinct_surrogates(spark, table):
    # Made-up people.
    texts = ["Anna Berg met Dr. Berg", "Prof. Dr. Ngozi van Okafor-Lund left", "Frau Berg's", "Mme O'Neil, Berg-Bau"]
    texts += [f"{n} Berg" for names in private_data.KNOWN.values() for n in names]
    rows = [r.text for r in private_data.pseudonymise(
        table(list(enumerate(texts))), "key").orderBy("doc_id").collect()]
    first, family = re.fullmatch(r"(\w+) (\w+) met Dr\. \2", rows[0]).groups()
    assert family != "Berg" and rows[2] == f"Frau {family}'s"
    assert re.fullmatch(r"Prof\. Dr\. (?!Ngozi)\w+ van (?!Okafor)\w+ left", rows[1])
    assert re.fullmatch(r"Mme (?!O'Neil)\w+, Berg-Bau", rows[3])
    given = [r.removesuffix(f" {family}") for r in rows[4:]]
    known = {n for names in private_data.KNOWN.values() for n in names}
    assert first in given and len(set(given)) == len(given) == len(known) and not known & set(given)


def test_fingerprints_follow_edits(table):
    a, b = " ".join(words(1, 400)), " ".join(words(2, 400))
    one, edited, same, other, empty = fingerprints.fingerprints([a, a[:500] + "x" + a[501:], a, b, ""])
    assert (one == same).all() and not empty.any()
    assert (one == edited).mean() > 0.8 and (one == other).mean() < 0.2
    texts = [a, None, b, "abcd", "xyz"]
    rows = {r.doc_id: r for r in fingerprints.edit_report(table(list(enumerate(texts)))).collect()}
    assert rows[3].edited_sha256 == hashlib.sha256(b"abcx").hexdigest()
    assert rows[4].edited_sha256 == hashlib.sha256(b"xyz").hexdigest() and len(rows) == 5
    prints = table([(1, one.tobytes().hex()), (2, edited.tobytes().hex()), (3, other.tobytes().hex())],
                   "doc_id long, fingerprint string")
    assert [(r.a, r.b) for r in fingerprints.similar(prints).collect()] == [(1, 2)]


def test_similar_fingerprints_match_all_pairs(table, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK", 4)  # several blocks in small bands
    draw = np.random.default_rng(2)
    base = draw.integers(0, 256, fingerprints.SAMPLES)
    rows = []
    for i in range(24):  # the first shares one band with all others but nothing else
        row = draw.integers(0, 256, len(base)) if i % 6 == 0 else base.copy()
        row[:fingerprints.BAND] = base[:fingerprints.BAND]
        changed = draw.choice(np.arange(fingerprints.BAND, len(base)), len(base) // 5, replace=False)
        row[changed] = draw.integers(0, 256, len(changed))
        rows.append(row.astype(np.uint8))
    prints = table([(i, r.tobytes().hex()) for i, r in enumerate(rows)], "doc_id long, fingerprint string")
    alike = {(i, j): (rows[i] == rows[j]).mean() for i, j in itertools.combinations(range(24), 2)}
    found = [(r.a, r.b) for r in fingerprints.similar(prints).collect()]
    assert sorted(found) == [pair for pair, likeness in alike.items() if likeness >= 0.6] and len(found) > 50


def test_audit_locates_damage(spark, table):
    rows = [(f"f{i % 2}", i * 40_000, bytes([i]) * 9) for i in range(60)]
    left = table(rows, "file string, offset long, record binary")
    # One record deliberately corrupted, one lost.
    right = left.filter("offset <> 80000").withColumn(
        "record", F.when(F.col("offset") == 1_200_000, F.lit(b"bad")).otherwise(F.col("record")))
    found = {(r.file, r.offset, r.state) for r in fixity.audit(left, right).collect()}
    assert found == {("f0", 80_000, "missing right"), ("f0", 1_200_000, "changed")}
    assert fixity.audit(left, left).count() == 0 and fixity.audit(left.limit(0), left.limit(0)).count() == 0


def test_languages_of_held_out_texts(table):
    draw = random.Random(5)
    kinds = {"xa": "aeiou bdf", "xb": "zyxw qjk"}
    rows = [(i, "".join(draw.choices(kinds[k], k=300)), k) for i, k in enumerate(["xa", "xb"] * 60)]
    rows += [(900, None, None), (901, "12 34 !", None), (902, "", "xa")]
    docs = table(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs).collect()}
    assert all(found[i].lang_pred == k for i, _, k in rows[:-3])
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert language_id.identify(docs.withColumn("lang", F.lit(None).cast("string"))).count() == len(rows)


def test_main_text_of_a_page():
    page = ("<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div>"
            "<article><h1>Head &amp; line</h1><p>First <b>part</b>\n of it" + " more words" * 30
            + "<p>Short.</p><div class='comments'><p>I disagree</p></div></article>"
            "<footer>&copy; x</footer><script>var t='</p>';</script></body></html>")
    assert main_text(page).split("\n") == [
        "Head & line", "First part of it" + " more words" * 30, "Short."]
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""


def test_main_text_in_wrappers_named_after_boxes():
    text = "Running text of the page" + " more words" * 30
    comments = "<div class='comments'><article><p>I disagree" + " at length" * 40 + "</p></article></div>"
    for name in ("content has-sidebar", "no-sidebar", "comments-open"):
        for tag in ("article", "section"):
            page = (f"<body><div class='menu'><a>Menu</a></div><div class='{name}'><{tag}><p>{text}</p><p>{text}</p>"
                    f"</{tag}><div class='sidebar'><p>Buy this</p></div></div></body>")
            assert main_text(page) == f"{text}\n{text}"
    assert main_text(f"<div class='no-sidebar'><article><p>{text}</p><p>End.</p></article>{comments}</div>") \
        == f"{text}\nEnd."
    assert main_text("<div class='comments'><p>I disagree</p></div><article><p>Short.</p></article>") == "Short."


def test_main_text_keeps_all_of_an_article():
    body = "".join(f"<p>{i}" + " more words" * 30 + "</p>" for i in range(9))
    lines = re.findall("<p>(.*?)</p>", body)
    lead = "A lead of some length" + " and more" * 20
    extra = "<div class='copyright'>Rights" + " reserved" * 20 + "</div>"
    page = f"<h1>Title</h1><p>Lead</p><div class='body'>{body}</div><p>End</p>"
    assert main_text(f"<body><article>{page}</article>{extra}").split("\n") == ["Title", "Lead", *lines, "End"]
    assert main_text(f"<main><p>{lead}</p><article>{body}</article></main>{extra}").split("\n") == [lead, *lines]
    assert main_text(f"<div><p>{lead}</p><div>{body}</div></div><p>x</p>").split("\n") == [lead, *lines]


def test_main_text_behind_an_unclosed_head():
    for start in ("<body><p>", "<p>", "", "<b>"):
        assert main_text(f"<html><head><title>T</title><meta charset='utf-8'>\n{start}All of it") == "All of it"
    assert main_text("<head><noscript><link><body><p>All of it") == "All of it"


def test_main_text_keeps_sections_whatever_their_anchors():
    text = "Running text of the page" + " more words" * 30
    for wrap in ("<article>{}</article>", "<div>{}</div>", "<form method='post'><input type='hidden'>{}</form>",
                 "<nav><a>Menu</a><article>{}</article>"):
        page = wrap.format(f"<h2 id='related-work'>Related work</h2><p>{text}</p><h2 id='social'>Social</h2>"
                           f"<section id='share-prices'><p>{text}</p></section>"
                           "<form class='search'><label>Find</label></form>")
        assert main_text(f"<body>{page}<footer>Imprint</footer></body>") == f"Related work\n{text}\nSocial\n{text}"


def test_main_text_without_an_article_element():
    text = "Running text of the page" + " more words" * 30
    page = (f"<body><header><h1>Site</h1></header><nav><p>{text}</p></nav><h1>Title</h1><p>Lead</p>"
            f"<div class='body'><p>{text} <span class='ad'>Buy <b>this</b></span>now</p><p>{text}</p></div>"
            f"<div role='complementary'><p>{text}</p></div><p>Imprint</p></body>")
    assert main_text(page) == f"Title\nLead\n{text} now\n{text}"


def test_page_table_keeps_its_rows(table):
    pages = table([(1, "u", "<article><p>One &amp; two</article>", 0), (1, "u", None, 0), (None, None, "", 0)],
                  "page_id long, url string, html string, text int")
    rows = sorted((r.page_id or 0, r.text, r.n_chars) for r in extract(pages).collect())
    assert rows == [(0, "", 0), (1, "", 0), (1, "One & two", 9)]
    assert extract(pages.limit(0)).count() == 0


def test_surrogates_keep_country_script_and_checksum(table):
    # Made-up people, accounts and numbers.
    texts = ["Dr. Иванов", "DE89 3704 0044 0532 0130 00", "+44 20 7946 0958", "4111 1111 1111 1111",
             "0171 2345678", "020 7946 0958", "+1 202-555-0143"]
    docs = table([(i, t, "a", 2) for i, t in enumerate(texts)], "doc_id long, text string, put_for string, _text_key int")
    rows = private_data.pseudonymise(docs, "key").orderBy("doc_id").collect()
    assert all((r.put_for, r["_text_key"]) == ("a", 2) and r.text != t for r, t in zip(rows, texts))
    name, account, phone, card, mobile, local, american = (r.text for r in rows)
    assert re.fullmatch(r"Dr\. [А-Я][а-я]+", name)
    plain = account.replace(" ", "")
    assert re.fullmatch(r"DE\d\d( \d{4}){4} \d\d", account) and int(f"{plain[4:]}1314{plain[2:4]}") % 97 == 1
    assert re.fullmatch(r"\+44 \d\d \d{4} \d{4}", phone) and re.fullmatch(r"\+1 \d{3}-\d{3}-\d{4}", american)
    digits = [int(d) for d in reversed(card.replace(" ", ""))]
    assert card[0] == "4" and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert re.fullmatch(r"0\d{3} \d{7}", mobile) and re.fullmatch(r"0\d\d \d{4} \d{4}", local)


def test_surrogates_where_a_form_is_used_up(table):
    # Made-up: all numbers of a short form, and most addresses of one.
    numbers = [f"+41 {i // 100:02} {i % 100:02}" for i in range(10_000)]
    letters = "abcdefghijklmnopqrstuvwxyz"
    mails = [f"{a}@{b}.com" for a in letters for b in letters]
    docs = table([(0, "; ".join(numbers)), (1, "; ".join(mails))])
    first, second = (r.text.split("; ") for r in private_data.pseudonymise(docs, "key").orderBy("doc_id").collect())
    assert sorted(first) == numbers and all(x != y for x, y in zip(first, numbers))
    assert len(set(second)) == len(mails) and not set(second) & set(mails)


def test_a_page_address_alone_is_no_secret(table):
    page = "https://example.com/wiki/Main_Page/History2"
    assert {r.spans for r in secret_scan.secrets(table([(i, page) for i in range(10)])).collect()} == {""}
