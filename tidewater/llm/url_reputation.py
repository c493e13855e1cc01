"""URL filter by host reputation, estimated with empirical Bayes.

Pages with a known outcome (bad or not) are counted per host.  A host with few such pages says
little by itself, so its rate of bad pages is shrunk towards that of its registered domain, the
domain's towards that of its suffix, and the suffix's towards the overall rate.  Each level has a
beta-binomial prior whose weight is fitted to how much the rates on that level differ.  A host is
blocked if even the lower bound of its posterior rate is far above the overall rate.  Written
rules go first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import read_table, save
from tidewater.llm.toxicity import ToxicityModel, fit, labelled_documents, score
from tidewater.session import work_dir

#: Address prefixes with a fixed verdict.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Standard deviations between a host's posterior mean and its lower bound.
DEVIATIONS = 1.645
#: A host is blocked if even at its lower bound, the odds that a page is bad are over this many
#: times the odds among all pages.
WORST_ODDS = 5.0
#: Labelled documents that page texts are compared with, on average, if there are more.
SAMPLE_DOCUMENTS = 8_000
#: Suffixes of several labels under which anyone can register a name; all others have one label.
LONG_SUFFIXES = (
    "ac.jp ac.nz ac.uk ac.za co.id co.il co.in co.jp co.kr co.nz co.th co.uk co.za com.ar com.au "
    "com.br com.cn com.co com.hk com.mx com.my com.pl com.sg com.tr com.tw com.ua com.vn edu.au "
    "gov.au gov.uk ltd.uk me.uk ne.jp net.au net.br net.cn net.nz net.uk or.jp or.kr org.au "
    "org.br org.cn org.nz org.uk org.za plc.uk blogspot.com github.io"
).split()


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null.

    A rule is a host and the start of a path; it fits the host and its subdomains.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        fits = F.when(((host == rule_host) | host.endswith("." + rule_host))
                      & path.startswith(slash + rule_path), F.lit(rule)).otherwise(fits)
    return fits


def url_suffix(host: Column) -> Column:
    """The part of a host under which names are registered: one of ``LONG_SUFFIXES`` or the last label."""
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(LONG_SUFFIXES), last_two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The suffix of a host and the label before it."""
    return F.when(F.substring_index(host, ".", -2).isin(LONG_SUFFIXES),
                  F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def _shrink(level: DataFrame, key: str, prior: Column) -> DataFrame:
    """Adds ``weight`` (of the prior, in pages) and ``rate`` to rows with ``bad`` of ``n`` pages.

    The weight follows from the spread of the rates around their priors beyond what chance
    explains, pooled over all rows of the level.
    """
    expected = F.col("prior") * (1 - F.col("prior"))
    spread = (F.col("bad") - F.col("n") * F.col("prior")) ** 2
    level = level.withColumn("prior", prior)
    # For a beta-binomial: E[(bad - n p)^2] = n p (1 - p) (1 + (n - 1) / (weight + 1)).
    fit = level.agg(F.sum(spread - F.col("n") * expected).alias("beyond"),
                    F.sum(F.col("n") * (F.col("n") - 1) * expected).alias("room"))
    share = F.least(F.greatest(F.coalesce(F.try_divide("beyond", "room"), F.lit(0.0)),
                               F.lit(1e-4)), F.lit(0.99))
    return (level.crossJoin(F.broadcast(fit.select((1 / share - 1).alias("weight"))))
            .withColumn("rate", (F.col("bad") + F.col("weight") * F.col("prior"))
                        / (F.col("n") + F.col("weight")))
            .select(key, "bad", "n", "weight", "rate", *(c for c in level.columns
                                                          if c in ("domain", "suffix") and c != key)))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host``, ``rate`` of bad pages (posterior mean), its lower ``bound`` and the ``overall`` rate.

    ``outcomes`` has ``host`` and ``bad`` (boolean), one row for each page with a known outcome;
    null outcomes are left out.
    """
    hosts = (outcomes.where("bad is not null").groupBy("host")
             .agg(F.count_if("bad").alias("bad"), F.count("*").alias("n"))
             .withColumn("domain", registered_domain(F.col("host")))
             .withColumn("suffix", url_suffix(F.col("host"))))
    totals = [F.sum("bad").alias("bad"), F.sum("n").alias("n")]
    overall = hosts.agg(*totals).select(((F.col("bad") + 1) / (F.col("n") + 2)).alias("up"))
    suffixes = _shrink(hosts.groupBy("suffix").agg(*totals).crossJoin(F.broadcast(overall)),
                       "suffix", F.col("up"))
    domains = _shrink(hosts.groupBy("domain", "suffix").agg(*totals)
                      .join(suffixes.select("suffix", F.col("rate").alias("up")), "suffix"),
                      "domain", F.col("up"))
    rated = _shrink(hosts.join(domains.select("domain", F.col("rate").alias("up")), "domain"),
                    "host", F.col("up"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + F.col("weight") + 1))
    return (rated.crossJoin(F.broadcast(overall.select(F.col("up").alias("overall"))))
            .select("host", "rate", (F.col("rate") - DEVIATIONS * deviation).alias("bound"), "overall"))


def page_text(html: Column) -> Column:
    """The text between the tags of a page, without scripts and styles."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")


def page_outcomes(pages: DataFrame, model: ToxicityModel) -> DataFrame:
    """``host`` and ``bad`` of each page: whether its text looks like that of documents labelled as bad.

    The address plays no part.  Pages without html have no outcome.
    """
    bad = score(page_text(F.col("html")), model) >= 0.5
    return pages.where("html is not null").select(url_host(F.col("url")).alias("host"), bad.alias("bad"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    The longest fitting rule decides.  Without one, the host's reputation does; hosts without
    outcomes are allowed.  A url that is null or has no ``://`` has an empty host and path.  Repeated
    rows get equal verdicts, and an empty table gives none.
    """
    judged = (pages.select("page_id", url_host(F.col("url")).alias("host"),
                           url_path(F.col("url")).alias("path"))
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)))
    odds = F.col("bound") / (1 - F.col("bound"))
    usual = F.col("overall") / (1 - F.col("overall"))
    blocked = (host_reputation(outcomes).where(odds > WORST_ODDS * usual)
               .select("host", F.lit("block").alias("reputation")))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    return (judged.join(blocked, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce(by_rule, "reputation", F.lit("allow")).alias("verdict")))


def url_reputation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the addresses of all pages, by rules and by what their hosts' pages say.

    Page texts are judged by a classifier of the labelled documents; toxic ones and those of bad quality
    are bad.
    """
    pages, docs, labels = (read_table(spark, folder, name) for name in ("pages", "documents", "labels"))
    work = work_dir(spark, "url-reputation")
    bad = F.coalesce((F.col("toxic") == 1) | (F.col("quality") == 0), F.lit(False)).cast("int")
    model = fit(labelled_documents(docs, labels.select("doc_id", bad.alias("toxic")), SAMPLE_DOCUMENTS), work)
    outcomes = save(page_outcomes(pages, model), work, "outcomes")
    return judge_urls(pages, outcomes, RULES)
