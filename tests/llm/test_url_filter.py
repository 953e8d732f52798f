"""Test sort-based URL rule matching against a brute-force check of every rule on every URL."""

import random
import re

from spate.llm import queries, recipe, sql
from spate.llm.tables import literal_table
from spate.llm.url_filter import RULE_SCHEMA, apply_url_rules, create_rule_table
from tests.llm import corpus
from tests.support.compare import assert_matches_sql, assert_rows


def expected_url_verdict(
    page_id: int | None, url: str | None, rules, default: str = "allow"
) -> tuple:
    authority, *rest = re.split(
        "(?=/)", re.split("[?#]", (url or "").partition("://")[2])[0], maxsplit=1
    )
    host = authority.encode().lower().decode()
    path = "".join(rest)
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return page_id, host, path, rule, verdict


def test_url_verdicts_match_brute_force_with_edge_cases(spark, medium_dir, tmp_path):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://ORG/",
        "x://a.org",
        "x://a.org?/",
        "x://notexample.org/es/x",
    ]
    urls += [
        "x://Ü.Example.org/en/1\n#/",
        "x://example.org:80/es/",
        "x://example.org./es/",
        "a://com/de/b://org/",
    ]
    urls += ["x://com/de/\U0010ffff", "x://.com/fr/", "x://com/de/" + "long/" * 20_000]
    edge_cases = [(5000 + i, url, None) for i, url in enumerate(urls)]
    rows = [
        *corpus.read_input_rows(medium_dir, "pages"),
        *edge_cases,
        edge_cases[4],
        (None, "x://com/de/", ""),
    ]
    result_df = queries.url_verdicts(spark, corpus.folder(spark, tmp_path, pages=rows))
    assert_rows(
        result_df, [expected_url_verdict(*row[:2], recipe.URL_RULES) for row in rows]
    )


def test_url_verdicts_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, medium_dir), sql.URL_VERDICTS, medium_dir
    )


def test_nested_and_conflicting_rules_with_skewed_host(spark):
    rng = random.Random(3)

    def random_host_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("ab/!", k=rng.randint(0, 5)))

    rules = [(*random_host_path(), rng.choice(["allow", "block"])) for _ in range(400)]
    rows = [
        (
            i,
            "http://"
            + "".join(random_host_path() if i % 3 else ("a.ab", random_host_path()[1])),
            "",
        )
        for i in range(3000)
    ]
    rules_df = literal_table(
        spark,
        [*rules, (None, "/", "block"), ("a", "/", None), ("A-B", None, "block")],
        RULE_SCHEMA,
    )
    result_df = apply_url_rules(
        corpus.create_corpus_df(spark, rows, "pages"), rules_df, default="review"
    )
    assert_rows(
        result_df,
        [
            expected_url_verdict(*row[:2], [*rules, ("a-b", "", "block")], "review")
            for row in rows
        ],
    )


def test_empty_rule_table_returns_default_verdict(spark):
    result_df = apply_url_rules(
        corpus.create_corpus_df(spark, [(1, "x://a/b", "")], "pages"),
        create_rule_table(spark, []),
    )
    assert_rows(result_df, [(1, "a", "/b", None, "allow")])
