import re
from random import Random

import pytest

from sigsieve.errors import InvalidOptionError
from sigsieve.llm.url_rules import RULE_SCHEMA, with_matching_prefixes, apply_url_rules
from sigsieve.operators.frames import create_small_dataframe
from tests.llm.texts import with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.frames import get_query_plan, get_partition_sizes

EDGE_CASE_URLS = [
    None,
    "",
    "a.org/x",
    "://",
    "http://A.ORG",
    "http://É.a.org/É?q=/x#/y",
    "http://a.org?x://b.org/x",
    "http://user@a.org:80/x",
    "http://.a.org./x\ny",
    "http://a.org/" + "x" * 100_000,
    "http://" + "a." * 5000 + "org/\U0010ffff",
]


def _reference_match_url(url: str | None, rules: list[tuple]) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_longest_matching_rule_takes_precedence(spark):
    random = Random(0)

    def generate_host_and_path(min_labels: int) -> tuple[str, str]:
        labels = random.choices(
            ["a", "ab", "a-b", "b"], k=random.randint(min_labels, 3)
        )
        path = "".join(random.choices(["/", "x", "é"], k=random.randint(0, 4)))
        return ".".join([*labels, random.choice(["org", "or"])]), f"/{path}"

    rules = [
        (random.choice(["allow", "block"]), *generate_host_and_path(0))
        for _ in range(200)
    ]
    rules += [("block", "a.org", ""), ("allow", "b.or", "/x"), ("block", "b.or", "/x")]
    urls = [
        *EDGE_CASE_URLS,
        *EDGE_CASE_URLS,
        *("https://{}{}".format(*generate_host_and_path(1)) for _ in range(1500)),
    ]
    pages_df = create_small_dataframe(spark, list(zip(urls)), "url string")
    pages_df = with_conflicting_columns(pages_df, "host", "verdict", "key")
    invalid_rules = [("block", None, "/"), (None, "org", "/"), ("maybe", "org", "/")]
    verdicts_df = apply_url_rules(
        pages_df,
        create_small_dataframe(spark, rules + invalid_rules, RULE_SCHEMA),
        bare_hosts=False,
    )
    expected = [(url, *_reference_match_url(url, rules), "kept") for url in urls]
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict", "key"), expected
    )


def test_port_or_userinfo_does_not_bypass_rules(spark):
    urls = [
        "http://me@a.org:80/x",
        "http://A.org./",
        "http://a.org",
        "http://a.org@b.org/",
    ]
    rules_df = create_small_dataframe(spark, [("allow", "A.org", None)], RULE_SCHEMA)
    verdicts_df = apply_url_rules(
        create_small_dataframe(spark, list(zip(urls)), "url string"),
        rules_df,
        default="block",
    )
    assert_same_rows(
        verdicts_df.select("url", "verdict"), zip(urls, ["allow"] * 3 + ["block"])
    )


def test_prefix_matching_spreads_skewed_key_across_partitions_without_a_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(20_000).selectExpr("id", "'org.hot.' AS key")
    prefixes_df = create_small_dataframe(
        session, [("org.", 1), ("org.hot.", 2)], "prefix string, value int"
    )
    matched_df = with_matching_prefixes(skewed_df, prefixes_df)
    assert not re.search("Join|Python", get_query_plan(matched_df))
    partition_sizes = get_partition_sizes(matched_df.where("stack = array(1, 2)"))
    assert sum(partition_sizes) == 20_000 and partition_sizes[0] < 7000


def test_handles_empty_inputs_and_rejects_invalid_default(spark):
    pages_df = create_small_dataframe(spark, [("http://a.org/",)], "url string")
    rules_df = create_small_dataframe(spark, [("block", "org", "/")], RULE_SCHEMA)
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
    assert apply_url_rules(pages_df, rules_df.limit(0)).first()[1:] == (
        "a.org",
        "/",
        None,
        "allow",
    )
    with pytest.raises(InvalidOptionError):
        apply_url_rules(pages_df, rules_df, default="maybe")
