"""Test URL rules and host reputation. All hosts are synthetic."""

from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pytest

from feltmill.llm import queries, urls
from feltmill.llm.urls import DEFAULT_STRENGTH, UrlRule, classify_urls
from feltmill.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support.archive import get_fixture_dir, read_fixture_table, write_rows
from tests.support.compare import assert_same_rows

URL_RULE_CASES = {
    None: ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?x=/es/": ("example.org", "", None, "allow"),
    "HTTP://WWW.Example.ORG/es/1#a?b": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org/en/12?u=http://a.com/de/": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
    "x://com/fr/" + "a" * 100_000: ("com", "/fr/" + "a" * 100_000, "com/fr/", "allow"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
}


def create_pages_df(spark, page_urls):
    return create_small_df(
        spark, [{"url": url} for url in page_urls], {"url": "string"}
    )


def create_outcomes_df(spark, counts: dict[str, tuple[int, int]]):
    rows = [
        {"url": f"http://{host}/", "bad": n < num_bad}
        for host, (num_bad, num_pages) in counts.items()
        for n in range(num_pages)
    ]
    return create_small_df(
        spark, [*rows, {"url": None, "bad": None}], {"url": "string", "bad": "boolean"}
    )


def test_longest_matching_rule_takes_precedence(spark, capsys):
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [*URL_RULE_CASES, *URL_RULE_CASES]),
        "host",
        "site",
        "row",
    )
    classified_df = classify_urls(
        pages_df, create_outcomes_df(spark, {}), queries.URL_RULES
    )
    classified_df.explain()
    assert "Python" not in capsys.readouterr().out
    rows = classified_df.collect()
    assert len(rows) == 2 * len(URL_RULE_CASES) and {
        (row.site, row.row) for row in rows
    } == {("clash", "clash")}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == URL_RULE_CASES
    assert (
        classify_urls(
            create_pages_df(spark, []), create_outcomes_df(spark, {})
        ).collect()
        == []
    )


def test_reputation_combines_host_and_domain_outcomes(spark):
    counts = {f"h{n}.good{d}.test": (n % 3, 20) for n in range(4) for d in range(6)}
    counts |= {f"h{n}.spam.co.uk": (19 - n % 2, 20) for n in range(4)}
    counts |= {
        "shop.fine.co.uk": (1, 40),
        "unlucky.good0.test": (2, 2),
        "hacked.good1.test": (190, 200),
    }
    expected = {
        "h0.spam.co.uk": "block",
        "user@H0.spam.co.uk.:8080": "block",
        "unseen.spam.co.uk": "block",
        "hacked.good1.test": "block",
        "h0.good1.test": "allow",
        "unlucky.good0.test": "allow",
        "unseen.fine.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    classified_df = classify_urls(
        create_pages_df(spark, [f"http://{host}" for host in expected]),
        create_outcomes_df(spark, counts),
    )
    assert {
        row.url.removeprefix("http://"): row.verdict for row in classified_df.collect()
    } == expected


def test_single_page_updates_each_level_without_double_counting(spark):
    pages_df = create_pages_df(
        spark,
        ["http://a.x.test", "http://b.x.test", "http://y.test", "http://z.invalid"],
    )
    classified_df = classify_urls(
        pages_df, create_outcomes_df(spark, {"a.x.test": (1, 1)})
    )
    rates = [row.bad_rate for row in classified_df.orderBy("url").collect()]
    assert rates == pytest.approx(
        [(DEFAULT_STRENGTH / 2 + 1) / (DEFAULT_STRENGTH + 1)] * 3 + [2 / 3]
    )


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    rules = [
        UrlRule("block", "test", "/ab"),
        UrlRule("allow", "a.test", "/"),
        UrlRule("allow", "b.io"),
        UrlRule("block", "b.io"),
    ]
    classified_df = classify_urls(
        create_pages_df(spark, ["http://a.test/ab", "http://b.io/"]),
        create_outcomes_df(spark, {}),
        rules,
    )
    assert {row.rule: row.verdict for row in classified_df.collect()} == {
        "a.test/": "allow",
        "b.io": "block",
    }


def test_public_suffix_list_determines_suffix_label_count(spark, tmp_path):
    (tmp_path / "suffixes.dat").write_text(
        "// a comment\n\nil\nCO.il  and a remark\n*.ck\n!www.ck\nk12.ma.us\n"
    )
    expected = {
        "a.co.il": 2,
        "a.b.il": 1,
        "a.b.ck": 2,
        "a.www.ck": 1,
        "a.k12.ma.us": 3,
        "a.ma.us": 1,
        "": 1,
    }
    label_count_expr = urls._suffix_label_count_expr(
        urls.read_suffixes(spark, str(tmp_path / "suffixes.dat"))
    )
    assert (
        dict(
            create_pages_df(spark, expected)
            .toDF("site")
            .selectExpr("site", label_count_expr)
            .collect()
        )
        == expected
    )


def test_blocking_depends_on_page_labels_not_hostname(spark, tmp_path):
    hosts = [
        "daisies.test",
        "casino-pills.test",
        *(f"plain{index}.test" for index in range(4)),
    ]
    pages = [
        {"page_id": n, "url": f"http://{hosts[n % 6]}/{n}", "html": hosts[n % 6]}
        for n in range(120)
    ]
    labels = [
        {"doc_id": n, "quality": int(n % 12 != 0), "toxic": int(n % 12 == 6)}
        for n in range(90)
    ]
    write_rows(pages, "pages", tmp_path / "pages.parquet")
    write_rows(labels, "labels", tmp_path / "labels.parquet")
    verdicts = Counter(
        (row.host, row.verdict)
        for row in queries.url_verdicts(spark, str(tmp_path)).collect()
    )
    assert verdicts == {
        (host, "block" if host == "daisies.test" else "allow"): 20 for host in hosts
    }


def reference_posteriors(
    outcomes: list[tuple[str, bool | None]],
) -> dict[str, tuple[float, float]]:
    """Return ``(alpha, alpha + beta)`` for each host's beta posterior."""
    labels = [is_bad for _, is_bad in outcomes if is_bad is not None]
    posteriors = {(): (sum(labels) + 1, len(labels) + 2)}
    for depth in (1, 2, 3):
        groups = defaultdict(list)
        for host, is_bad in outcomes:
            groups[
                (host.split(".")[-1], ".".join(host.split(".")[-2:]), host)[:depth]
            ] += ([] if is_bad is None else [is_bad])
        priors, dispersion_sum, total_weight = {}, 0, 0
        for key, group_labels in groups.items():
            (alpha, concentration), n = posteriors[key[:-1]], len(group_labels)
            mean = priors[key] = (alpha - sum(group_labels)) / (concentration - n)
            if n > 1:
                dispersion_sum += (
                    (min(n, 20) - 1)
                    * (
                        (sum(group_labels) - n * mean) ** 2 / (n * mean * (1 - mean))
                        - 1
                    )
                    / (n - 1)
                )
                total_weight += min(n, 20) - 1
        strength = min(
            max(1 / max(round(dispersion_sum / total_weight, 6), 1e-9) - 1, 2), 100
        )
        posteriors = {
            key: (
                strength * priors[key] + sum(group_labels),
                strength + len(group_labels),
            )
            for key, group_labels in groups.items()
        }
    return {key[-1]: posterior for key, posterior in posteriors.items()}


def test_url_verdicts_matches_reference_implementation(spark):
    labels = read_fixture_table("sf0.1", "labels").to_pylist()
    is_bad = {row["doc_id"]: row["toxic"] == 1 or row["quality"] == 0 for row in labels}
    pages, outcomes = [], []
    for page in read_fixture_table("sf0.1", "pages").to_pylist():
        parts = urlsplit(page["url"])
        pages.append(
            {
                "page_id": page["page_id"],
                "host": parts.netloc.lower(),
                "path": parts.path,
            }
        )
        path_stem = (
            parts.path.removesuffix("/").removesuffix(".html").rpartition("/")[2]
        )
        outcomes.append(
            (
                parts.hostname,
                is_bad.get(int(path_stem)) if path_stem.isdigit() else None,
            )
        )
    posteriors = reference_posteriors(outcomes)
    for page, (hostname, _) in zip(pages, outcomes, strict=True):
        alpha, concentration = posteriors[hostname]
        rate = alpha / concentration
        lower_bound = max(
            rate - 1.645 * (rate * (1 - rate) / (concentration + 1)) ** 0.5, 0.0
        )
        page.update(
            rule=None,
            verdict="block" if lower_bound > 0.5 else "allow",
            bad_rate=rate,
            bad_rate_low=lower_bound,
        )
        for verdict, host, path in sorted(
            queries.URL_RULES, key=lambda rule: len(rule.host + rule.path)
        ):
            if f".{page['host']}".endswith(f".{host}") and page["path"].startswith(
                path
            ):
                page.update(rule=host + path, verdict=verdict)
    assert_same_rows(queries.url_verdicts(spark, get_fixture_dir("sf0.1")), pages)
