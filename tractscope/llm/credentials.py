"""Secret scan: candidate credentials judged by a random forest.

Patterns propose candidates: values in quotes after ``=`` or ``:``, values without quotes
after the name of a credential, passwords in URLs, long runs of letters and digits, and
private key blocks. They propose too much on purpose. A random forest
removes false findings by the candidate's length and character transitions, the part of
it that is made of dictionary words, the document's path, and the words beside it.

The forest learns from labelled findings. ``plant_findings`` makes some: it puts invented
credentials and harmless look-alikes into excerpts of the corpus, so that a first forest can be
fitted without hand-made labels. Reviewed findings of the same columns can be added to
them or take their place.

Everything here is a Spark expression; candidates stay within the row of their text.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractscope.llm.fingerprints import with_value
from tractscope.llm.trees import Tree, as_column, read_trees, weigh_examples

#: Words beside a value that name a credential, and words that name something harmless.
CREDENTIAL_WORDS = r"(?i)(?:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key|private[_ -]key|auth|bearer|credential)"
#: What names a credential on its left: such a word, or the user in a URL.
CREDENTIAL_LEFT = CREDENTIAL_WORDS + r"|://[^\s/:@]*+:$"
HARMLESS_WORDS = r"(?i)(?:sha1|sha256|md5|checksum|digest|commit|revision|uuid|guid|example|sample|placeholder|dummy|isbn|phone|card|order|invoice)"

QUOTED = r"(?<=[=:][ ]{0,2}[\"'])[^\s\"']{8,}+(?=[\"'])"
#: The password in ``scheme://user:password@host``, for user names of up to 255 characters.
IN_URL = r"(?<=:)(?<=://[^\s/:@]{0,255}:)[^\s/@\"']++(?=@)"
#: What is assigned to the name of a credential without quotes. The short test comes first, as it fails at most places.
ASSIGNED = (
    r"(?<=[=:][ ]{0,2})(?<=(?:" + CREDENTIAL_WORDS + r")[A-Za-z0-9_-]{0,20}[\"']?[ ]{0,2}[=:]{1,2}[ ]{0,2})"
    r"(?![A-Za-z+]{2,20}://)[^\s\"'&;,<>]{8,}+"
)
#: Letters and digits, at least 8 behind "=" and 16 elsewhere; "=" belongs to them as padding only, and the name of a credential is none.
RUN = (
    r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?![A-Za-z0-9_-]{0,40}?(?:" + CREDENTIAL_WORDS + r")[A-Za-z0-9_-]{0,40}+=[^\s=])"
    r"(?:[A-Za-z0-9_+/-]{16,}+|(?<==)[A-Za-z0-9_+/-]{8,}+)(?:={1,2}+(?![A-Za-z0-9_+/-]))?+"
)
KEY_BLOCK = r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,30}PRIVATE KEY-----)?"
CANDIDATE = f"{KEY_BLOCK}|{QUOTED}|{IN_URL}|{ASSIGNED}|{RUN}"

#: Parts that mark a value as made of language or as a stand-in.
DICTIONARY = (
    r"(?i)(?:the|and|for|you|your|this|that|with|from|have|not|are|was|will|can|all|new|name|user|value|test|example|sample|change|"
    r"me|here|insert|default|none|null|true|false|string|number|file|path|data|page|index|image|style|content|version|id|key|"
    r"tion|ing|ment|able|ness|less|ung|keit|heit|ción|eau|xxx+|000+|123)"
)
TEST_PATH = r"(?i)(?:test|example|sample|fixture|mock|doc)"
#: Characters of text on either side that count as neighbouring words.
CONTEXT = 40
#: How credentials stand in texts, as (before, value, after). All are invented; {kind:n} stands for n random characters.
SECRET_FORMS = [
    ('token = "', "{hex:40}", '"'), ("api_key = ", "{hex:32}", ""), ("api_key=", "{lower:12}", " next"), ("token: ", "ghp_{mixed:36}", ""),
    ('aws_secret_access_key = "', "{mixed:20}/{mixed:19}", '"'), ("aws_secret_access_key_1=", "{lower:16}", ""), ("", "AKIA{capitals:16}", ""), ("key ", "AKIA{capitals:16}", " in use"),
    ("password=", "{mixed:12}", ""), ("password: ", "{letters:6}{digits:1}{letters:4}", ""), ('"password": "', "{mixed:14}", '"'), ('password: "', "{hex:40}", '"'),
    ("pwd = ", "{mixed:10}", ""), ("postgres://user:", "{mixed:12}", "@host/db"), ("https://admin:", "{letters:6}{digits:2}", "@site.org/"), ("GET /a?token=", "{lower:8}", "&page=2"),
    ("Authorization: Bearer ", "{mixed:36}", ""), ("", "xoxb-{digits:11}-{mixed:24}", ""), ('client_secret: "', "{mixed:24}", '"'),
    ("", "-----BEGIN PRIVATE KEY-----\n{mixed:36}\n{mixed:36}\n-----END PRIVATE KEY-----", ""),
]
#: What looks like a credential and is none, in the same form.
HARMLESS_FORMS = [
    ("commit ", "{hex:40}", ""), ("md5: ", "{hex:32}", ""), ('sha256 = "', "{hex:64}", '"'), ('integrity="', "sha256-{mixed:36}", '"'), ("uuid=", "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}", ""),
    ("order ", "{digits:16}", ""), ("card: ", "{digits:16}", ""), ("", "{digits:18}", ""), ("id=", "{digits:12}", ""), ("invoice: ", "{capitals:4}-{digits:12}", ""),
    ("see ", "/static/images/page{digits:1}/version_{digits:1}/index", ""), ("at https://site.org", "/content/2021/file-{digits:5}-name", ""), ("", "user_image_{digits:4}_data_style", ""),
    ('password = "', "your_password_here{digits:1}", '"'), ("api_key = ", "example_value_{digits:3}", ""), ("token = ", "undefined_value", ""), ("password: ", "changeme{digits:3}", ""), ("secret: ", "insert-your-key-here", ""),
]
#: Excerpts of the corpus that findings are planted in, and their length.
EXCERPTS, EXCERPT_SIZE = 1_000, 160
#: Most distinct findings of each label that the forest is fitted on, and most rows that stand for one of them.
MAX_FINDINGS = 5_000
DRAWS = 8


def find_candidates(text: Column, path: Column) -> Column:
    """An array of candidates (start, end, value, left, right, features) in order; code points, end exclusive.

    Null and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    in_tests = F.coalesce(F.regexp_like(path.cast("string"), F.lit(TEST_PATH)).cast("double"), F.lit(0.0))

    def placed(values: Column, gaps: Column) -> Column:
        steps = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda gap, value: F.length(gap) + F.length(value))
        ends = F.aggregate(steps, F.array(F.lit(0)), lambda done, step: F.array_append(done, F.element_at(done, -1) + step))
        return with_value(ends, lambda ends: F.transform(values, lambda value, k: candidate(value, F.get(ends, k + 1), F.get(gaps, k), F.get(gaps, k + 1))))

    def candidate(value: Column, end: Column, before: Column, after: Column) -> Column:
        c = {"start": end - F.length(value), "end": end, "value": value, "left": F.right(before, F.lit(CONTEXT)), "right": F.left(after, F.lit(CONTEXT))}
        return F.struct(*[v.alias(k) for k, v in c.items()], _features(c, in_tests).alias("features"))

    def between(values: Column) -> Column:
        """What lies between the values; only a text that has some is searched again."""
        return F.when(F.size(values) > 0, F.split(text, CANDIDATE, -1)).otherwise(F.array().cast("array<string>"))

    found = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    return with_value(found, lambda values: with_value(between(values), lambda gaps: placed(values, gaps)))


def _features(c: dict[str, Column], in_tests: Column) -> Column:
    value, size = c["value"], F.length(c["value"]).cast("double")

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    transitions = count(value, r"(?<=[0-9])(?=[^0-9])|(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])")
    covered = size - F.length(F.regexp_replace(value, DICTIONARY, ""))
    return F.array(
        size, transitions / size, count(value, "[0-9]") / size, count(value, "[A-Z]") / size,
        F.size(F.array_distinct(F.split(value, ""))) / F.least(size, F.lit(64.0)), covered / size, in_tests,
        F.least(count(c["left"], CREDENTIAL_LEFT), F.lit(1.0)),
        F.least(count(F.concat_ws(" ", c["left"], c["right"]), HARMLESS_WORDS), F.lit(1.0)),
        F.regexp_like(c["left"], F.lit("[=:] {0,2}[\"']?$")).cast("double"),
    )


def label_findings(candidate: Column) -> Column:
    """1 for a plain secret, 0 for a plain false finding, null where a person would have to look.

    A plain secret is a private key, or a mixed value assigned to a name of a credential
    that no harmless word stands beside. Plain false findings are numbers, values without
    digits, and values that are mostly words.
    """
    f = candidate["features"]
    return (
        F.when(candidate["value"].startswith("-----BEGIN"), 1.0)
        .when((f[2] > 0.95) | (f[2] == 0) | (f[5] > 0.6), 0.0)
        .when((f[7] == 1) & (f[9] == 1) & (f[8] == 0) & (f[1] > 0.1), 1.0)
    )


def candidates_by_text(docs: DataFrame, text_col: str = "text", path_col: str | None = "source") -> DataFrame:
    """(row, candidates): ``row`` holds all columns of the document."""
    path = F.col(path_col) if path_col else F.lit("")
    return docs.select(F.struct("*").alias("row"), find_candidates(F.col(text_col), path).alias("candidates"))


def fit_forest(findings: DataFrame, max_findings: int = MAX_FINDINGS, seed: int = 1) -> list[tuple[float, Tree]]:
    """A forest fitted on rows (features, label), equal ones as one weighted finding.

    ``max_findings`` bounds the distinct findings of each label, so neither label can crowd
    out the other. With findings of one label only, every candidate gets that label; with
    none, label 0.
    """
    chosen = weigh_examples(findings.where("label is not null").select("features", "label"), ["label"], max_findings)
    seen = [r[0] for r in chosen.select("label").distinct().collect()]
    if len(seen) < 2:
        return [(1.0, float(seen[0]) if seen else 0.0)]
    # Each tree draws its own rows; a frequent finding comes as several rows, so that hardly a tree misses it.
    rows = F.least(F.ceil("weight"), F.lit(DRAWS)).cast("int")
    chosen = chosen.select(
        array_to_vector("features").alias("features"), "label", (F.col("weight") / rows).alias("weight"), F.explode(F.array_repeat(F.lit(0), rows))
    )
    forest = RandomForestClassifier(numTrees=15, maxDepth=5, minInstancesPerNode=2, seed=seed, weightCol="weight")
    model = forest.fit(chosen.select("features", "label", "weight"))
    return [(weight / model.getNumTrees, tree) for weight, tree in read_trees(model)]


def _drawn(form: str, seed: Column) -> Column:
    """The form with random characters in its places; equal seeds draw equal ones."""
    pieces = re.split(r"\{(\w+):(\d+)\}", form)
    made = [F.lit(pieces[0])]
    for k in range(1, len(pieces), 3):
        digest = F.sha2(F.concat(seed, F.lit(f" {form} {k}")), 256)
        mixed = F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", "")
        kinds = {
            "hex": digest, "digits": F.translate(digest, "abcdef", "012345"), "letters": F.translate(digest, "0123456789", "ghijklmnop"),
            "mixed": mixed, "lower": F.lower(mixed), "capitals": F.upper(mixed),
        }
        made += [F.left(kinds[pieces[k]], F.lit(int(pieces[k + 1]))), F.lit(pieces[k + 2])]
    return F.concat(*made)


def plant_findings(docs: DataFrame, text_col: str = "text", path_col: str | None = "source", excerpts: int = EXCERPTS) -> DataFrame:
    """(text, path, start, end, label): excerpts of the texts with an invented finding at (start, end); label 1 is a secret.

    Each of ``excerpts`` different excerpts, chosen by a hash, comes once with every form.
    """
    text = F.coalesce(text_col, F.lit(""))
    at = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - EXCERPT_SIZE, F.lit(1))).cast("int") + 1
    path = F.col(path_col).cast("string") if path_col else F.lit("")
    chosen = docs.select(F.substring(text, at, F.lit(EXCERPT_SIZE)).alias("around"), path.alias("path")).distinct()
    chosen = chosen.withColumn("seed", F.xxhash64("around", "path").cast("string")).orderBy("seed").limit(excerpts)
    forms = [(form, label) for label, some in ((1.0, SECRET_FORMS), (0.0, HARMLESS_FORMS)) for form in some]
    planted = F.array(*[
        F.struct(F.lit(before).alias("before"), _drawn(value, F.col("seed")).alias("value"), F.lit(after).alias("after"), F.lit(label).alias("label"))
        for (before, value, after), label in forms
    ])
    rows = chosen.select("path", F.left("around", F.lit(EXCERPT_SIZE // 2)).alias("left"), F.substring("around", EXCERPT_SIZE // 2 + 1, EXCERPT_SIZE).alias("right"), F.inline(planted))
    start = F.length("left") + 1 + F.length("before")
    whole = F.concat("left", F.lit(" "), "before", "value", "after", F.lit(" "), "right")
    return rows.select(whole.alias("text"), "path", start.alias("start"), (start + F.length("value")).alias("end"), "label")


def fit_on_corpus(docs: DataFrame, text_col: str = "text", path_col: str | None = "source", max_findings: int = MAX_FINDINGS) -> list[tuple[float, Tree]]:
    """A forest fitted on findings planted in excerpts of ``docs``, and on the plain cases that stand beside them."""
    found = candidates_by_text(plant_findings(docs, text_col, path_col), "text", "path").select("row.*", F.explode("candidates").alias("c"))
    hit = (F.col("c.start") < F.col("end")) & (F.col("c.end") > F.col("start"))
    return fit_forest(found.select("c.features", F.when(hit, F.col("label")).otherwise(label_findings(F.col("c"))).alias("label")), max_findings)


def scan_secrets(docs: DataFrame, forest: list[tuple[float, Tree]], text_col: str = "text", path_col: str | None = "source", threshold: float = 0.5) -> DataFrame:
    """(row, n_candidates, secrets): secrets is an array of (start, end, score) in order."""
    scored = candidates_by_text(docs, text_col, path_col).select("row", F.size("candidates").alias("n_candidates"), F.transform(
        "candidates", lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), as_column(forest, c["features"]).alias("score"))
    ).alias("scored"))
    return scored.select("row", "n_candidates", F.filter("scored", lambda c: c["score"] >= threshold).alias("secrets"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each span (start, end) replaced by ``mark``; spans are in order and apart. Null stays null."""
    state = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    cut = F.aggregate(
        spans, state,
        lambda done, s: F.struct(
            F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark)).alias("text"), s["end"].alias("at")
        ),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, cut).otherwise(text)
