import random
import time
import re

from pyspark.sql import functions as F

from wattline.llm import personal_data, secret_scan, winnowing

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def secrets_by_regex(text):
    """Spans of the three general rules as (start, rule, end)."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def plain_by_regex(text):
    """Spans of personal data as (kind, start, end), each expression run over the whole text."""
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        checksum = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        if 13 <= len(digits) <= 19 and checksum % 10 == 0:
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def shared_with_benchmark(text, items):
    """(words, hit words, items) by comparing every window with every position."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        n = min(10, len(item))
        windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                ids.add(str(item_id))
    return len(own), len(hit), sorted(ids)


def test_secrets_equal_plain_regex_search(spark):
    # Made-up credentials and fragments of them.
    rng = random.Random(4)
    bits = ["password", "PassWd", "secret: ", "token=", "api_key", "APIKEY", " = ", ":", '"', "'", "abcdef0123456789", "0123456789abcdef01", "Zz9", "AKIA", "AKIAABCDEFGHIJKLMN", "é", "😀", " ", "\n", "deadbeef", "x" * 12]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(30))) for _ in range(400)] + [None, "", "token=secret=" + "a" * 12 + "é", "ab " * 40_000 + "password=hunter2hunter2"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(4)
    found = secret_scan.find_secrets(docs, secret_scan.RULES[:3]).collect()
    assert {r.doc_id: [(s.start, s.order, s.end) for s in r.secrets] for r in found} == {i: secrets_by_regex(t or "") for i, t in enumerate(texts)}
    assert {r.row for r in found} == {"x"}


def test_further_secret_kinds(spark):
    # Made-up credentials.
    key, forge = "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1B2" * 9
    docs = spark.createDataFrame([(1, f"é {key} {forge}.")], "doc_id long, text string")
    assert secret_scan.find_secrets(docs).select(secret_scan.span_list(F.col("secrets"))).first()[0] == "private_key:2:33,forge_token:34:74"


def test_long_runs_take_seconds(spark):
    """Made-up texts of one repeated character or match, which must not cost the square of their length."""
    texts = ["meet at noon" + " " * 100_000 + "x", "7" * 100_000, "one" + " -" * 50_000, "(" * 100_000 + "at", "at " * 30_000, "0123456789abcdef " * 20_000, "eyJabc" * 20_000, "1." * 50_000]
    docs = spark.createDataFrame([(t, 0) for t in texts], "text string, secrets int")
    start = time.monotonic()
    spans = [r.secrets_ for r in secret_scan.find_secrets(docs).collect()]
    assert [len(s) for s in spans] == [0, 1, 0, 0, 0, 20_000, 0, 0]
    assert [(s.start, s.end) for s in spans[5]] == [(17 * i, 17 * i + 16) for i in range(20_000)]
    assert len(personal_data.find_personal_data(docs).collect()) == len(texts)
    assert time.monotonic() - start < 40


def test_trigram_queries():
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == [frozenset({frozenset({"aki", "kia"})})]
    assert secret_scan.trigram_query("[0-9a-f]{16,}") == []
    (clause,) = secret_scan.trigram_query("(?:token|api_?key)=x*")
    assert clause == {frozenset({"tok", "oke", "ken", "en="}), frozenset({"api", "pik", "ike", "key", "ey="}), frozenset({"api", "pi_", "i_k", "_ke", "key", "ey="})}


def test_plain_personal_data_equals_regex_search():
    # Made-up addresses and numbers.
    rng = random.Random(8)
    bits = ["a.b", "@", "mail", ".com", "-", "1.2.3.4", "999.1.1.1", ".", "4111 1111 1111 1111", "411111111111", "+44 20 7946 0958", "+1(555)", " ", "0", "12", "é", "\n", "%"]
    for _ in range(4000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(16)))
        assert [tuple(s) for s in personal_data.plain_spans(text)] == plain_by_regex(text), text


def test_disguised_personal_data_maps_back(spark):
    # Made-up addresses and numbers.
    cases = {
        "é write to jane.doe [at] example [dot] org today": ["jane.doe [at] example [dot] org"],
        "mail bob at example dot com now": ["bob at example dot com"],
        "jаne@exаmple.com": ["jаne@exаmple.com"],
        "call plus four four two zero seven nine four six oh nine five eight!": ["plus four four two zero seven nine four six oh nine five eight"],
        "host １９２.168.0.1 is up": ["１９２.168.0.1"],
        "we met at the dot of noon": [],
        "Look at example.com for help": [],
        "we met at booking.com": [],
        "mail jane.doe at example.com now": ["jane.doe at example.com"],
        "or max99   at   example.com": ["max99   at   example.com"],
        "plain a@b.org": ["a@b.org"],
        "hans(at)beispiel.de": ["hans(at)beispiel.de"],
        "frag jane [at] example.com": ["jane [at] example.com"],
        "x<AT>y.org": ["x<AT>y.org"],
        "call +44 20 seven nine four six 0958, please": ["+44 20 seven nine four six 0958"],
        "card 4111 one one one one 1111 1111, two left": ["4111 one one one one 1111 1111"],
        "card 4111 one one one one 1111 1112": [],
        "look at 192 dot 168 dot 0 dot 1 first": ["192 dot 168 dot 0 dot 1"],
        "host one nine two dot 168 dot zero dot one": ["one nine two dot 168 dot zero dot one"],
        "mail bob at example dot nl now": ["bob at example dot nl"],
        "mail bob [at] shop dot example dot com dot br": ["bob [at] shop dot example dot com dot br"],
    }
    rows = [*((t, e) for t, e in cases.items()), (None, []), ("", []), ("at dot " * 20_000, [])]
    docs = spark.createDataFrame([(t, e, 1) for t, e in rows], "text string, expected array<string>, kind int")
    for r in personal_data.find_personal_data(docs).collect():
        assert [r.text[s.start : s.end] for s in r.personal_data] == r.expected


def test_contamination_equals_comparing_all_windows(spark):
    rng = random.Random(6)
    word = lambda: rng.choice(["the", "The", "cat", "É", "é", "x1", "on", "mat", "7", "日本"])
    items = [(i, " ".join(word() for _ in range(rng.choice([10, 12, 15, 30])))) for i in range(12)] + [(50, "only four SHORT words"), (51, "unusual"), (52, None), (53, " . "), (3, "a second text of item number three with ten words")]
    texts = [None, "", "Unusual, indeed", "only four short", "Only-four-short-words!"]
    for _ in range(150):
        source = rng.choice(items)[1] or ""
        cut = source.split()[rng.randrange(5) : rng.randrange(5, 30)]
        texts.append(" ".join(word() for _ in range(rng.randrange(30))) + ", " + "; ".join(cut) + ". " + " ".join(word() for _ in range(rng.randrange(12))))
    texts.append(" ".join([items[0][1]] * 2000))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, print string").repartition(4)
    benchmark = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, n int")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in winnowing.contamination(docs, benchmark).collect()}
    assert found == {i: shared_with_benchmark(t, items) for i, t in enumerate(texts)}
    clean = {i for i, t in enumerate(texts) if not shared_with_benchmark(t, items)[1]}
    assert {r.doc_id for r in winnowing.drop_contaminated(docs, benchmark).collect()} == clean
    assert winnowing.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert winnowing.contamination(docs.limit(0), benchmark).count() == 0


