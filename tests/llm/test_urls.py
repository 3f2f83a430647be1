"""Tests for URL word segmentation, naive Bayes classification and allow/block rules. All sites are fictitious."""

import itertools
import math
import random
from collections import Counter

import pytest

from tallygraph.llm.queries import RANK_FILE, URL_RULES, url_verdicts
from tallygraph.llm.urls import (
    ALLOW,
    BLOCK,
    Lexicon,
    Rule,
    TokenizedUrls,
    fit_url_model,
    classify_urls,
)
from tallygraph.session import settings, create_small_df
from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import get_vocabulary_path

WORD_COUNTS = {
    "cheap": 30,
    "pills": 9,
    "on": 90,
    "line": 20,
    "online": 40,
    "win": 25,
    "casino": 5,
    "garden": 20,
    "tips": 9,
}
WORD_COUNTS |= {
    "news": 50,
    "best": 60,
    "a": 200,
    "an": 70,
    "ant": 3,
    "ban": 4,
    "banana": 2,
    "example": 50,
    "com": 50,
}


def make_urls_df(spark, urls):
    return create_small_df(spark, zip(urls), "url string")


@pytest.fixture
def lexicon(spark):
    texts = [f"{word} " * count for word, count in WORD_COUNTS.items()]
    return Lexicon.fit(
        create_small_df(spark, zip(texts), "html string"), extra_words=()
    )


def test_viterbi_finds_most_likely_segmentation(spark, lexicon):
    def neg_log_likelihood(words):
        return -sum(
            math.log(
                WORD_COUNTS.get(word, 0.1 ** len(word))
                / (sum(WORD_COUNTS.values()) + 1)
            )
            for word in words
        )

    names_df = create_small_df(
        spark,
        zip(["cheappills", "winonline", "bananant", "xqwinzz", "a", "q"]),
        "name string",
    )
    actual = dict(rows(lexicon.split(names_df)))
    for name, words in actual.items():
        cut_sets = itertools.chain.from_iterable(
            itertools.combinations(range(1, len(name)), n) for n in range(len(name))
        )
        segmentations = (
            [name[a:b] for a, b in itertools.pairwise([0, *cuts, len(name)])]
            for cuts in cut_sets
        )
        assert neg_log_likelihood(words.split()) == pytest.approx(
            min(map(neg_log_likelihood, segmentations))
        )
    assert len(actual) == 6 and actual["winonline"] == "win online"


def test_lexicon_keeps_rare_and_long_words(spark):
    long_word = "donaudampfschifffahrtsgesellschaft"
    texts = [
        "<p class='x'>Garden tips, garden</p>",
        None,
        f"tips <b>TIPS</b> rare {long_word}",
    ]
    lexicon = Lexicon.fit(
        create_small_df(spark, zip(texts), "html string"), extra_words=["casino"]
    )
    assert (lexicon.n_words, rows(lexicon.counts, "count")) == (
        7,
        [(1,), (1,), (1,), (2,), (3,)],
    )
    urls = TokenizedUrls.of(
        make_urls_df(spark, [f"http://www.RareCasino24.com/garden_tips{long_word}"]),
        lexicon,
    )
    assert (
        classify_urls(urls, fit_url_model(urls)).first().words
        == f"www rare casino com garden tips {long_word}".split()
    )


def test_scores_match_multinomial_naive_bayes(spark, lexicon):
    examples = [
        ("http://cheappills.com/best", 1),
        ("http://gardentips.com/news/news", 0),
        ("http://bestnews.com", 0),
    ]
    labelled_df = create_small_df(
        spark,
        [*examples, ("http://cheapcasino/news/news", None)],
        "url string, bad int",
    )
    urls = TokenizedUrls.of(labelled_df, lexicon)
    blocked = Counter("cheap pills com /best".split())
    allowed = Counter("garden tips com /news /news best news com".split())
    vocab_size = len(blocked + allowed)
    odds = 1 / 3
    for word in ("cheap", "/news", "/news"):
        odds *= (
            (blocked[word] + 1)
            / (blocked.total() + vocab_size)
            / ((allowed[word] + 1) / (allowed.total() + vocab_size))
        )
    classified_df = classify_urls(
        urls, fit_url_model(urls, label="bad", seeds=())
    ).filter("bad IS NULL")
    assert classified_df.first().block_probability == pytest.approx(odds / (1 + odds))


def test_supervised_model_outperforms_seed_word_baseline(spark, lexicon):
    rng, records = random.Random(1), []
    for i in range(400):
        class_words = (
            ["cheap", "win", "pills", "casino"]
            if i % 2
            else ["garden", "tips", "news", "banana"]
        )
        words = [
            *rng.choices(class_words, k=2),
            *rng.choices(["best", "online", "an", "line"], k=2),
        ]
        url = f"http://{''.join(rng.sample(words, 4))}.com/"
        records.append((url, i % 2, i % 2 if i < 300 else None))
    urls = TokenizedUrls.of(
        create_small_df(spark, records, "url string, truth int, bad int"), lexicon
    )
    held_out = (
        classify_urls(urls, fit_url_model(urls, label="bad"))
        .filter("bad IS NULL")
        .collect()
    )
    assert sum((row.verdict == BLOCK) == row.truth for row in held_out) >= 98
    assert (
        sum(
            ("pills" in row.words or "casino" in row.words) == row.truth
            for row in held_out
        )
        < 95
    )


def test_classifier_learns_words_cooccurring_with_seed_words(spark, lexicon):
    good = [
        f"http://{a}{b}.example.com/news"
        for a in ("best", "garden", "news")
        for b in ("tips", "online", "news")
    ]
    bad = [
        "http://casinowin.example.com/",
        "http://cheappills.example.com/",
        "http://cheap-casino-win.example.com/",
    ]
    model = fit_url_model(
        TokenizedUrls.of(make_urls_df(spark, (good + bad) * 50), lexicon)
    )
    unseen = {
        "http://bestpills.com": BLOCK,
        "http://cheapwin.com/": BLOCK,
        "http://gardenonline.com/tips": ALLOW,
    }
    unseen |= {
        "http://poker.example.org/": BLOCK,
        "http://news.example.com/poker": ALLOW,
    }
    assert (
        dict(
            rows(
                classify_urls(
                    TokenizedUrls.of(make_urls_df(spark, unseen), lexicon), model
                ),
                "url",
                "verdict",
            )
        )
        == unseen
    )


def test_seed_substring_in_common_word_is_not_blocked(spark, data_dir, tmp_path):
    get_vocabulary_path(RANK_FILE)
    harmless = [
        "alphabets",
        "downloads",
        "crossroads",
        "heartspecialist",
        "oilspills",
        "threads",
        "adulthood",
    ]
    harmful = [
        "poker",
        "freebets",
        "bestonlinecasino",
        "cheapviagrashop",
        "bannerads",
        "pokerstars",
        "dietpills",
    ]
    expected = {
        f"http://{name}.example.com/": BLOCK if name in harmful else ALLOW
        for name in harmless + harmful
    }
    injected_df = create_small_df(
        spark, enumerate(expected, start=-len(expected)), "page_id bigint, url string"
    )
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet").unionByName(
        injected_df, allowMissingColumns=True
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert (
        dict(
            rows(
                url_verdicts(spark, str(tmp_path)).join(injected_df, "page_id"),
                "url",
                "verdict",
            )
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_url_parsing_and_rule_matching(spark, lexicon, broadcast_limit):
    long_name = "a" * 5000
    expected = [
        (
            "HTTP://WWW.Example.NET/en/A?b=/c#d",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        (
            "http://a.b.c.d.example.com/de/x",
            "a.b.c.d.example.com",
            "/de/x",
            "example.com/de/",
            BLOCK,
        ),
        ("http://example.net", "example.net", "", None, ALLOW),
        ("http://example.net?x=/en/", "example.net", "", None, ALLOW),
        ("http://planet/", "planet", "/", None, ALLOW),
        ("http://É.org/fr/#http://x.net/", "É.org", "/fr/", "org/fr/", ALLOW),
        ("http://tie.org/x", "tie.org", "/x", "tie.org/", BLOCK),
        (
            f"http://{long_name}.net/{long_name}",
            f"{long_name}.net",
            f"/{long_name}",
            "net/",
            BLOCK,
        ),
        *[
            (url, "", "", None, ALLOW)
            for url in (None, None, "", "example.net/en/", "://")
        ],
    ]
    urls_df = make_urls_df(spark, [row[0] for row in expected]).selectExpr(
        "*", "1 AS host", "2 AS verdict", "3 AS digest"
    )
    rules = [*URL_RULES, Rule(ALLOW, "tie.org"), Rule(BLOCK, "TIE.org")]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        urls = TokenizedUrls.of(urls_df, lexicon)
        classified_df = classify_urls(urls, fit_url_model(urls), rules).filter(
            "digest = 3"
        )
        assert_rows_equal(
            rows(classified_df, "url", "host", "path", "rule", "verdict"), expected
        )


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    urls = TokenizedUrls.of(
        make_urls_df(spark, []),
        Lexicon.fit(make_urls_df(spark, []), "url", extra_words=()),
    )
    model = fit_url_model(urls)
    assert rows(classify_urls(urls, model)) == []
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(urls, model, [Rule("maybe", "org")])
