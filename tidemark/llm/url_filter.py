"""Allowing and blocking pages by their URLs: by rules, and by boosted trees where no rule fits.

A rule names a host and the start of a path, and fits that host with all its subdomains; of several that
fit, the longest decides, and of equally long ones the one with the longer host.  The trees judge all other
URLs.  They learn from labelled URLs, which are those that a rule decides unless the caller brings others, and
see lexical features alone: lengths, depth, digits, entropy, parameters, and how often labelled URLs of the same host
suffix or first folder are blocked.

A null URL, or one without ``://``, has neither host nor path; no rule fits it, and the trees judge it as an empty
URL.  If the labels know one verdict only, it holds for all other URLs; without labels, these are allowed.
A caller's columns named like the results are replaced.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.sources.tables import read_table

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
TRAIN_URLS = 100_000  # about how many different labelled URLs the trees learn from, chosen by hash
LEAST_SEEN = 20  # labelled URLs from which a suffix or folder has a rate of its own
TREES, DEPTH = 20, 4
_PARTS = r"^(?s).*?://([^/?#]*)([^?#]*)"
_RATES = {"suffix_rate": ["suffix"], "folder_rate": ["folder"], "both_rate": ["suffix", "folder"]}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of a URL; '' where it has none."""
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The rule that decides a URL, as a struct (verdict, rule); null if none fits."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1].index("/")), reverse=True):
        name, _, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}"),
                           F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict: string, rule: string>"))


def lexical_features(url: Column, host: Column, path: Column) -> list[Column]:
    """What the trees see of a URL besides the rates: lengths, depth, hyphens, digits, entropy, parameters."""
    url = F.coalesce(url, F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    times = lambda text, part: F.length(text) - F.length(F.replace(text, F.lit(part)))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c))) / length
    letters = F.filter(F.array_distinct(F.split(url, "")), lambda c: c != "")
    entropy = F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return [F.length(url), F.length(host), F.length(path), times(host, "."), times(path, "/"), times(host, "-"),
            F.length(F.regexp_replace(url, "[^0-9]", "")) / length, entropy, F.when(query != "", times(query, "&") + 1).otherwise(0)]


def url_features(urls: DataFrame) -> DataFrame:
    """``urls`` with the column url, and its host, path, suffix, folder and lexical features beside it."""
    host, path = host_and_path(F.col("url"))
    split = urls.withColumns({"host": host, "path": path})
    lexical = F.array(*(c.cast("double") for c in lexical_features(F.col("url"), F.col("host"), F.col("path"))))
    return split.withColumns({"suffix": F.substring_index("host", ".", -1), "folder": F.split_part("path", F.lit("/"), F.lit(2)), "lexical": lexical})


def blocked_rates(train: DataFrame) -> dict[str, DataFrame]:
    """Shares of blocked URLs per host suffix, per first folder and per both.

    At most TRAIN_URLS / LEAST_SEEN rows each, however many URLs there are.
    """
    return {name: stored(train.groupBy(*keys).agg(F.avg("blocked").alias(name), F.count("*").alias("n")).where(F.col("n") >= LEAST_SEEN).drop("n"), "rates")
            for name, keys in _RATES.items()}


def fit_trees(labelled: DataFrame):
    """A function that adds ``score``, the likelihood that a URL is to be blocked, to :func:`url_features`.

    ``labelled`` has the columns url and blocked (0 or 1).
    """
    held = labelled.select("url", F.col("blocked").cast("double").alias("blocked"))
    different = held.agg(F.approx_count_distinct("url")).first()[0]
    chosen = F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < F.lit((1 << 20) * min(1.0, TRAIN_URLS / max(different, 1)))
    train = stored(url_features(held.where(chosen).groupBy("url").agg(F.max("blocked").alias("blocked"))), "urls")
    seen, mean = train.agg(F.count("*"), F.avg("blocked")).first()
    if not seen or mean in (0.0, 1.0):
        return lambda urls: urls.withColumn("score", F.lit(mean or 0.0))
    rates = blocked_rates(train)

    def with_vector(urls: DataFrame) -> DataFrame:
        for name, rate in rates.items():
            urls = urls.join(rate, _RATES[name], "left")
        known = [F.coalesce(name, F.lit(mean)) for name in rates]
        return urls.withColumn("features", array_to_vector(F.concat("lexical", F.array(*known))))

    trees = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(with_vector(train))
    return lambda urls: trees.transform(with_vector(urls)).withColumn("score", vector_to_array("probability")[1])


def judge_urls(df: DataFrame, rules: Sequence[tuple[str, str]] = RULES, labelled: DataFrame | None = None, url: str = "url") -> DataFrame:
    """``df`` with the host and path of its URLs, the rule that fits, the verdict (allow or block) and the trees' score."""
    rows = df.select(F.struct("*").alias("own"), F.col(url).alias("url"))
    if labelled is None:
        verdict = fitting_rule(*host_and_path(F.col("url")), rules)["verdict"]
        labelled = rows.select("url", (verdict == "block").cast("int").alias("blocked")).where("blocked is not null")
    judged = fit_trees(labelled)(url_features(rows)).withColumn("decided", fitting_rule(F.col("host"), F.col("path"), rules))
    results = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("decided.rule"), "score": F.col("score"),
               "verdict": F.coalesce("decided.verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow"))}
    return judged.select(*(F.col(f"own.`{c}`") for c in df.columns if c not in results), *(c.alias(n) for n, c in results.items()))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule and verdict for the URL of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "score")
