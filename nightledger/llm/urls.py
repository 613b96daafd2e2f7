"""URL filter: host rules, and naive Bayes over the words that host names are made of."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from nightledger.session import new_run_folder
from nightledger.sources.tables import write_table

#: Words that mark a host as unwanted. Hosts with one of them are the examples from which the
#: filter learns what else is typical for such hosts.
UNWANTED = ("adult", "bet", "bets", "betting", "casino", "escort", "gambling", "malware", "phishing", "poker",
            "porn", "sex", "slots", "spam", "viagra", "warez", "xxx")
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
_LONGEST_WORD = 24
#: Parts of so few letters occur in very many names, so their rows are spread over many keys.
_SHORT_PART = 3
_SPREAD = 64
#: Letters of any script between other characters.
_NAME = r"(?U)([^\W\d_]+)"


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty for a null or a text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _ALPHABET.upper(), _ALPHABET), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, like ``example.org/news``, that fits; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


@dataclass
class HostWords:
    """Log probabilities of words, by which concatenated names are split (Viterbi over unigrams)."""

    words: dict[str, float]
    total: int

    def cost(self, word: str) -> float:
        """Unknown words cost more with every letter, so known ones are preferred within them."""
        known = self.words.get(word)
        return known if known is not None else math.log(10 / max(self.total, 1)) - len(word) * math.log(10)

    def split(self, name: str, whole: bool = True) -> list[str]:
        """The likeliest words of a name; the name itself may be one only if ``whole``."""
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(max((best[start][0] + self.cost(name[start:end]), start)
                            for start in range(max(0, end - _LONGEST_WORD), end)
                            if whole or end - start < len(name) or len(name) == 1))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return words[::-1]


def split_name(name: str, known: dict[str, int], total: int, unwanted: tuple[str, ...] = UNWANTED) -> list[str]:
    """Split a name by those of its parts that are names themselves, given with their counts.

    Names that run an unwanted word and other known ones together are no words, as they would hide it.
    """
    known = known | {word: known.get(word, 0) + 1 for word in unwanted if word in name}
    segmenter = HostWords({word: math.log(n / max(total, n)) for word, n in known.items()}, total)
    for longer in sorted(known, key=lambda x: (len(x), x)):
        if longer not in unwanted and any(word in longer for word in unwanted):
            parts = segmenter.split(longer, whole=False)
            if set(parts) & set(unwanted) and all(part in known for part in parts):
                del segmenter.words[longer]
    return segmenter.split(name)


def split_names(hosts: DataFrame) -> DataFrame:
    """The words of every different name between the delimiters of the column ``host``.

    All names make the dictionary. It is joined to the parts of each name, so it may be of any size.
    """
    names = (hosts.select(F.explode(F.regexp_extract_all("host", F.lit(_NAME), 1)).alias("name")).groupBy("name").count())
    names = write_table(names, f"{new_run_folder(hosts.sparkSession, 'urls')}/names")
    total = names.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]

    def parts(column: pa.Array) -> pa.Array:
        return pa.array([list({name[a:b] for a in range(len(name)) for b in range(a + 1, min(len(name), a + _LONGEST_WORD) + 1)})
                         for name in column.to_pylist()], pa.list_(pa.string()))

    def split(column: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array([split_name(name, {x["part"]: x["n"] for x in own}, total)
                         for name, own in zip(column.to_pylist(), known.to_pylist(), strict=True)], pa.list_(pa.string()))

    short = F.length("part") <= _SHORT_PART
    spread = F.when(short, F.pmod(F.xxhash64("name"), F.lit(_SPREAD)).cast("int")).otherwise(0)
    every = F.explode(F.when(short, F.sequence(F.lit(0), F.lit(_SPREAD - 1))).otherwise(F.array(F.lit(0))))
    entries = names.select(F.col("name").alias("part"), F.col("count").alias("n")).withColumn("spread", every)
    known = (names.select("name", F.explode(arrow_udf(parts, "array<string>")("name")).alias("part"))
             .withColumn("spread", spread).join(entries, ["part", "spread"], "left")
             .groupBy("name").agg(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("part", "n"))).alias("known")))
    return known.select("name", arrow_udf(split, "array<string>")("name", "known").alias("words"))


def _path_words(paths: pa.Array) -> pa.Array:
    """Words of paths, marked as such; numbers count as one word."""
    return pa.array([[f"p:{'0' if x.isdigit() else x}" for x in re.findall(r"\w+", path.lower())]
                     for path in paths.to_pylist()], pa.list_(pa.string()))


def blocked_urls(urls: DataFrame, unwanted: tuple[str, ...] = UNWANTED, examples: Column | None = None) -> DataFrame:
    """Those ``id`` of urls, given with ``host`` and ``path``, whose words are typical for unwanted hosts.

    Multinomial naive Bayes over all words of all urls, however rare: the hosts with an unwanted word
    are the examples, and those for which the condition ``examples`` holds. Counts stay in tables and are joined to the words of each url.
    """
    folder = new_run_folder(urls.sparkSession, "urls")
    hosts = urls.select("host").distinct()
    host_words = (hosts.select("host", F.explode(F.regexp_extract_all("host", F.lit(_NAME), 1)).alias("name"))
                  .join(split_names(urls), "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words")))
    bad = F.arrays_overlap("words", F.array(*[F.lit(word) for word in unwanted])) | (F.lit(False) if examples is None else examples)
    examples = write_table(
        urls.join(host_words.withColumn("bad", bad), "host", "left")
        .select("id", F.coalesce("bad", F.lit(False)).alias("bad"),
                F.concat(F.coalesce(F.transform("words", lambda x: F.concat(F.lit("h:"), x)), F.array().cast("array<string>")),
                         arrow_udf(_path_words, "array<string>")("path")).alias("words")), f"{folder}/examples")
    words = examples.select("id", "bad", F.explode("words").alias("word"))
    counts = write_table(words.groupBy("word").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")),
                         f"{folder}/words")
    all_bad, all_good, different = counts.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0)),
                                              F.count("*")).first()
    bad, good = examples.agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
    prior = math.log((bad + 1) / (good + 1))
    share = lambda column, total: F.log((F.col(column) + 1) / (total + different + 1))
    evidence = counts.select("word", (share("bad", all_bad) - share("good", all_good)).alias("evidence"))
    sums = words.select("id", "word").join(evidence, "word").groupBy("id").agg(F.sum("evidence").alias("evidence"))
    return (examples.select("id").join(sums, "id", "left")
            .where(F.coalesce("evidence", F.lit(0.0)) + prior > 0).select("id"))


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every page's url by the longest fitting rule, else by the words of its host and path.

    Needs columns ``page_id`` and ``url``; others are ignored. ``rules`` map rules to ``allow`` or
    ``block``. Hosts that a rule blocks as a whole are examples for the words of others; rules for
    paths say nothing about a host. Null urls and those without ``://`` have an empty host and path and are allowed unless
    most urls are unwanted. Repeated rows are judged alike; an empty table gives no rows. Returns
    page_id, host, path, rule and verdict.
    """
    host, path = split_url(F.col("url"))
    urls = write_table(pages.select("page_id", host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("id")),
                       f"{new_run_folder(pages.sparkSession, 'urls')}/urls")
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    hosts = {rule: verdict for rule, verdict in rules.items() if rule.partition("/")[2] == ""}
    whole = matching_rule(F.col("host"), F.lit("/"), hosts).isin([rule for rule, verdict in hosts.items() if verdict == "block"])
    blocked = blocked_urls(urls, examples=F.coalesce(whole, F.lit(False))).withColumn("blocked", F.lit(True))
    return (urls.join(blocked, "id", "left").withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "rule",
                    F.coalesce(by_rule, F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict")))
