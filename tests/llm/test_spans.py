"""Personal data and secrets: places against Python's regular expressions, and learnt ones."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tidewater.llm.personal_data import personal_data
from tidewater.llm.secrets import _covered, secret_spans
from tidewater.llm.spans import pattern_spans
from tests.llm.conftest import ODD_ROWS


@pytest.mark.parametrize("pattern", ["[0-9]+", "a|bc", r"\S+"])
def test_places_equal_those_of_a_sequential_search(spark, pattern):
    texts = ["", "no", "12 é34 😀5", "abca bc", "a" * 7, " ".join(map(str, range(3000)))]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", pattern_spans(F.col("t"), pattern).alias("s"))
    for row in rows.collect():
        assert [(s.start, s.end, s.value) for s in row.s] == [(m.start(), m.end(), m[0]) for m in re.finditer(pattern, row.t)]


def found(row, column):
    return [(s.kind, s.start, s.end) for s in row[column]]


def test_known_forms_and_near_misses(spark):
    # Numbers and addresses are made up.
    text = ("x.y@a.example.com 1.2.3.4.5.6.7.8 256.1.1.1 or 4111-1111 1111 1111 or 4111111111111112 "
            "+1 (555) 010-9999 +12 a@b")
    row = personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(k, text[a:b]) for k, a, b in found(row, "base")] == [
        ("email", "x.y@a.example.com"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111-1111 1111 1111"),
        ("phone", "+1 (555) 010-9999")]


def test_a_reliable_context_reveals_an_unseen_identifier(spark):
    # Made up: many known numbers after the same words, and one in an unknown form.
    rows = [(i, f"note {i}\nplease call +1 (555) 010-{1000 + i} today") for i in range(30)]
    rows += [(100, "please call 0199-22-77 today"), (101, "about 0199-22-77 birds")]
    result = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found(result[100], "learnt") == [("phone", 12, 22)]
    assert not result[101].learnt and not result[5].learnt


def test_a_context_with_many_unseen_identifiers_is_learnt(spark):
    # Made up: half of the numbers after the same words are local ones. Other words introduce
    # as many numbers, but mostly ones that stand everywhere.
    rows = [(i, f"my phone is +1 (555) 010-{1000 + i} today") for i in range(50)]
    rows += [(100 + i, f"my phone is 555-{1000 + i} today") for i in range(50)]
    rows += [(200 + i, f"moved in +1 (555) 020-{1000 + i} today") for i in range(20)]
    rows += [(300 + i, f"moved in {1980 + i} today") for i in range(20)]
    rows += [(1000 + 20 * j + i, f"{a} {b} {1980 + i}") for i in range(20)
             for j, (a, b) in enumerate([("the", "year"), ("born", "around"), ("built", "before"), ("since", "about")])]
    result = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found(result[100 + i], "learnt") == [("phone", 12, 20)] for i in range(50))
    assert not any(r.learnt for i, r in result.items() if not 100 <= i < 150)


def test_chains_of_contexts_are_followed_to_their_end(spark):
    # Made up: each context shares its numbers with the next; only the first has known ones.
    words = ["call", "ring", "dial", "text", "fax", "page"]
    rows = [(0, f"call +1 (555) 010-{1000 + i}") for i in range(9)]
    rows += [(link, f"{word} {link}55-{1000 + i}") for link in range(1, 6) for word in words[link - 1:link + 1] for i in range(9)]
    result = personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(len(r.base) + len(r.learnt) == 1 for r in result)


def test_weak_parts_count_only_together(spark):
    # Credentials are made up.
    key = "aB3" + "xY7z" * 9 + "Q"
    rows = [(1, f"{key} is a word"), (2, f"client_id = robot7 and then {key}"), (3, "client_id = robot7"),
            (4, f"client_id = robot7 {'far ' * 300} {key}"), (5, 'password: "abcdefghijkl" token=short AKIA' + "A" * 14)]
    result = {r.doc_id: r for r in secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [len(result[i].linked) for i in range(1, 6)] == [0, 2, 0, 0, 0]
    assert [s.kind for s in result[5].base] == ["assign", "access"]


def test_addresses_and_single_assignments_complete_nothing(spark):
    # Made-up addresses and credentials.
    key = "aB3" + "xY7z" * 9 + "Q"
    plain = ["https://en.example.org/wiki/List_of_Best_Albums_of_2019_By_Country", f"client_id = {key}",
             "see https://a.example.com/x and /wiki/List_of_Best_Albums_of_2019_By_Country too",
             "http://media.example.net/img/2021/07/Sunset-Over-The-Bay-Area-No-12-Large.jpeg and user_id=7777",
             "user_id=0123456789abcdef0123 at https://a.example.com", f"https://store.example.com/{key}/index.html"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*plain, f"https://a.example.com/login?next=1 {key}"])], "doc_id long, text string")
    result = {r.doc_id: r for r in secret_spans(rows).collect()}
    assert not any(result[i].linked for i in range(len(plain)))
    assert [s.kind for s in result[len(plain)].linked] == ["key"]


# The forms in their plain spelling, without the guards that make a search fast.
PLAIN_SECRETS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16)}


def _luhn(match):
    digits = [int(c) for c in match[0] if c.isdigit()]
    doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
    return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0


PLAIN_IDENTIFIERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", _luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= sum(c.isdigit() for c in m[0]) <= 15)}


@pytest.mark.parametrize("operator,forms,pieces", [
    (secret_spans, PLAIN_SECRETS, ["password", "Token", "api_key", "APIKEY", '"', "'", " ", "  ", ":", "=", "AKIA", "A1B2C3D4E5F6G7", "0123456789abcdef",
                                   "abc", "f", "-", ".", "é", "😀", "ZZ"]),
    (personal_data, PLAIN_IDENTIFIERS, ["a", "b.c", "@", "x-y", ".", "..", "%", "+", "1", "25", "256", "4111", "4111111111111111", "0000", "-", " ",
                                        "(", ")", "é", "😀", "+1 555", "10.0.0.1"])])
def test_base_spans_equal_a_search_with_the_plain_forms(spark, operator, forms, pieces):
    # Made-up texts of pieces that nearly or just match.
    pick = random.Random(12)
    texts = ["".join(pick.choices(pieces, k=pick.randint(1, 30))) for _ in range(4000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    total = 0
    for row in operator(rows).collect():
        wanted = {(kind, *m.span()) for kind, (form, fits) in forms.items() for m in re.finditer(form, texts[row.doc_id]) if fits(m)}
        assert set(found(row, "base")) == wanted and len(row.base) == len(wanted)
        total += len(wanted)
    assert total > 1000


def test_covered_spans_may_overlap():
    assert _covered("0123456789", [(2, 5), (3, 7), (8, 9)], "*") == "01*7*9"
    assert _covered(None, [(1, 2)], "*") is None


@pytest.mark.parametrize("operator", [personal_data, secret_spans])
def test_odd_rows_are_kept(odd_docs, no_docs, operator):
    assert operator(odd_docs).count() == len(ODD_ROWS)
    assert operator(no_docs).count() == 0
