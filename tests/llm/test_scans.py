"""Personal data and credentials against plain pattern searches. All data here is made up for the tests."""

import random
import re
import time

from scoreroute.llm.personal_data import Finder, cards_within, digits_of, find_personal_data, passes_luhn
from scoreroute.llm.secret_scan import credentials, scan_secrets

PIECES = ["a.b", "@", "x-y", ".com", ".", " ", "-", "+1", "(555)", "4539578763621486", "10.0.0.7", "300.1.1.1", "é", "12", "word", "+49 30 1234567", "_%", "\n"]


def test_fixed_patterns_equal_plain_search():
    rng, finder = random.Random(5), Finder()
    for _ in range(4000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 25)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m.group().split("."))]
        cards = [m for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits_of(m.group())) <= 19]
        want += [("card", *m.span()) for m in cards if passes_luhn(digits_of(m.group()))]
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits_of(m.group())) <= 15]
        assert [s[:3] for s in finder.spans(text) if s[3]] == want, text


def test_added_spans():
    finder = Finder()
    text = "é call +1 (269) 555-3296 4539578763621486 or see ftp://me:pw@host.example/x, IBAN DE89 3704 0044 0532 0130 00, 12 Long Elm Street"
    kinds = {kind: text[a:b] for kind, a, b, _ in finder.spans(text)}
    assert kinds["phone"] == "+1 (269) 555-3296" and kinds["card"] == "4539578763621486"
    assert kinds["account"] == "DE89 3704 0044 0532 0130 00" and kinds["address"] == "12 Long Elm Street" and kinds["url"].startswith("://me:pw@")
    assert finder.spans("An ordinary account of a road, 3 lines long.") == finder.spans(None) == []


def test_grouped_cards_next_to_other_numbers():
    finder = Finder()
    for text in ("4111 1111 1111 1111 12/26", "12 4111 1111 1111 1111 7", "3 3782 822463 10005 55"):
        cards = [text[a:b] for kind, a, b, base in finder.spans(text) if kind == "card" and not base]
        assert cards in (["4111 1111 1111 1111"], ["3782 822463 10005"]), text


def test_card_runs_pass_luhn():
    rng = random.Random(8)
    for _ in range(300):
        text = "".join(rng.choice("0123456789 ") for _ in range(60))
        for a, b in cards_within(text, 0, len(text)):
            assert 13 <= len(digits_of(text[a:b])) <= 19 and passes_luhn(digits_of(text[a:b]))


def test_personal_data_keeps_rows_and_columns(spark):
    rows = [(1, None, "x"), (1, "", "x"), (2, "me@here.org", None), (2, "me@here.org", None), (3, "w " * 400_000 + "1.2.3.4", "y")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, personal_data string")).collect()
    assert sorted((r.doc_id, len(r.personal_data)) for r in got) == [(1, 0), (1, 0), (2, 1), (2, 1), (3, 1)]
    assert find_personal_data(spark.createDataFrame([], "text string")).count() == 0


def test_credentials_equal_plain_search():
    rng = random.Random(6)
    pieces = ["password", "Token", "api_key", "APIKEY", "=", ":", " ", '"', "'", "abcdef0123456789", "deadbeef", "AKIA", "ABCDEFGH12345678", "x", "ſecret", "\n", "."]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 20)))
        word = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_key", "apikey"))
        want = [("assign", *m.span()) for m in re.finditer(rf"""({word})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m.group(2)) >= 12]
        want += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 18]
        want += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if m.end() - m.start() >= 16]
        order = ["assign", "access", "hex"]
        assert [s[:3] for s in credentials(text) if s[0] in order] == sorted(want, key=lambda s: (s[1], order.index(s[0]))), text


def test_ownership_separates_examples_from_live_values(spark):
    example, own = "password=example-value-01", "password=only-mine-000001"
    rows = [(i, example, f"owner{i % 4}") for i in range(8)] + [(8, f"{own} {example}", "owner1"), (9, own, "owner1"), (10, None, None), (10, None, None), (11, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.n_live, r.n_shared, len(r.secrets)) for r in scan_secrets(docs).collect()}
    assert got == {**{i: (0, 1, 1) for i in range(8)}, 8: (1, 1, 2), 9: (1, 0, 1), 10: (0, 0, 0), 11: (0, 0, 0)}
    assert scan_secrets(docs).count() == len(rows) and scan_secrets(docs.limit(0)).count() == 0


def test_many_repositories_of_one_owner_hold_an_example(spark):
    copied, own = "password=example-value-02", "password=only-mine-000002"
    rows = [(i, copied, f"repo{i}", "owner1") for i in range(12)] + [(20 + i, own, "repo1", "owner1") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repo string, source string")
    got = {r.doc_id: (r.n_live, r.n_shared) for r in scan_secrets(docs, repo_col="repo").collect()}
    assert got == {**{i: (0, 1) for i in range(12)}, **{20 + i: (1, 0) for i in range(12)}}


def test_long_runs_take_linear_time():
    finder, start = Finder(), time.monotonic()
    assert [k for k, *_ in finder.spans("1.2.3." + "0" * 1_000_000)] == ["ip"] == [k for k, *_ in finder.spans("1.2.3.0" + "0" * 5000 + "255")]
    for text in ("7" * 1_000_000, "+1" + " 1" * 200_000, "1." * 200_000, "12 " * 200_000, "a@" * 200_000):
        finder.spans(text)
    for text in ("eyJabcdefgh" * 100_000, "token " * 100_000, "a1" * 400_000, "-----BEGIN " * 50_000):
        credentials(text)
    assert time.monotonic() - start < 30
