"""Credentials in texts: key-like strings, of which a random forest removes the false positives."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.session import written

#: A whole run of key characters, 16 or more, with a digit among them or a known start.
KEY = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9]|AKIA)[A-Za-z0-9_+/-]{16,}+={0,2}"
NAME = "(?i:pass(?:word|wd|phrase)?|pwd|secret|token|credential|auth|(?:api|access|private)[_ -]?key)"
#: Words that name a credential, right before its value.
CREDENTIAL_NAME = NAME + r"\W{0,12}$"
#: What stands between such a word and a value given to it; at most 12 characters.
GIVEN = r"""["'`\])]{0,2}[ \t]{0,3}[:=]{1,2}>?[ \t]{0,3}["'`]?"""
#: A value up to its closing quote, or without quotes and the punctuation after it.
VALUE = "|".join([rf"(?<={q})[^\s{q}]\S*?(?={q}(?:[^A-Za-z0-9]|$)|\s|$)" for q in "\"'`"] + [r"""(?<!["'`])(?!["'`:=>])\S*[^\s.,;:)\]}>"'`]"""])
#: A value of any form that is given to a credential name, or a key anywhere; the first two conditions only save time.
CANDIDATE = rf"""(?:(?<=[:=> \t"'`])(?<=[:=]>?[ \t]{{0,3}}["'`]?)(?<={NAME}{GIVEN})(?:{VALUE})|{KEY})"""
#: Forms that some service gives to its keys and nothing else has.
SERVICE_KEY = r"^(?:AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{16,}|sk_live_[A-Za-z0-9]{16,})$"
UUID = r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
#: Words and word parts that make a string readable, as in names of files and pages.
DICTIONARY = "|".join(
    "access address archive article author book build category chapter class code comment content data date default demo "
    "detail document download draft example field figure file final folder form free game group help history home image "
    "index info item letter library link list local login manual market media member menu message model module music name "
    "network news note number object office order page paper part photo picture place plan play point post price print "
    "product profile program project public question record release report result review sample search section series "
    "server service session share shop site source standard start state story student style summary support system table "
    "test text theme time title topic travel type update user value version video view water week work world year".split()
)
#: A value that can be a word: letters with a vowel and no long run of consonants.
WORD = r"(?i)^(?=.*[aeiouyà-ÿ])(?!.*[b-df-hj-np-tv-xz]{5})\p{L}+[!?]?$"
CONTEXT = 32
FEATURES = ["length", "transitions", "digits", "upper", "readable", "path", "in_address", "named"]


def find_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, start, value, before, after): every possible credential with the characters around it, start from 0."""
    parts = (
        docs.where(F.col("text").rlike(CANDIDATE))
        .select("doc_id", F.split("text", CANDIDATE, -1).alias("gaps"), F.regexp_extract_all("text", F.lit(f"({CANDIDATE})"), F.lit(1)).alias("values"))
    )
    lengths = F.zip_with(F.slice("gaps", F.lit(1), F.size("values")), "values", lambda gap, value: F.length(gap) + F.length(value))
    ends = F.aggregate(
        lengths,
        F.array(F.lit(0)),
        lambda ends, n: F.array_append(ends, F.element_at(ends, -1) + n),
    )
    before = F.concat(F.coalesce(F.get("values", F.col("k") - 1), F.lit("")), F.get("gaps", F.col("k")))
    return parts.select("doc_id", "gaps", "values", ends.alias("ends"), F.posexplode("values").alias("k", "value")).select(
        "doc_id",
        (F.get("ends", F.col("k") + 1) - F.length("value")).alias("start"),
        "value",
        F.right(before, F.lit(CONTEXT)).alias("before"),
        F.left(F.get("gaps", F.col("k") + 1), F.lit(CONTEXT)).alias("after"),
    )


def ordinary_words(docs: DataFrame, candidates: DataFrame, min_docs: int = 10) -> DataFrame:
    """(word): lower-case words that ``min_docs`` rows of ``docs`` (text, ...) use, those not counted where it is one of ``candidates``.

    So a password that is copied with its text thousands of times is no word.
    """
    used = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"), F.lit(1).alias("n"))
    given = candidates.select(F.lower("value").alias("word"), F.lit(-1).alias("n")).where(F.col("word").rlike(r"^\p{L}+$"))
    return used.where("word != ''").unionByName(given).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs).select("word")


def with_coverage(candidates: DataFrame, words: DataFrame) -> DataFrame:
    """``candidates`` with the share of each value's characters that lie in ``words`` (word), of three letters or the whole value."""
    parts = F.explode(F.regexp_extract_all(F.lower("value"), F.lit(r"(\p{L}{3,}|^\p{L}+$)"), F.lit(1)))
    held = candidates.select("value").distinct().select("value", parts.alias("word")).join(words, "word")
    covered = held.groupBy("value").agg((F.sum(F.length("word")) / F.first(F.length("value"))).alias("coverage"))
    return candidates.join(covered, "value", "left").withColumn("coverage", F.coalesce("coverage", F.lit(0.0)))


def _in_sentence() -> Column:
    """Whether a value reads on like a word after a colon, as in "the secret: patience and practice"."""
    return F.col("before").rlike(r"[:=>][ \t]+$") & F.col("value").rlike(WORD) & F.col("after").rlike(r"^[.,;:!?)]{0,2}[ \t]+\p{L}")


def _share(pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace("value", pattern, "")) / F.length("value")


def with_features(candidates: DataFrame) -> DataFrame:
    """``candidates`` (value, before, after, coverage) with what the forest looks at: the string itself, its path and the words beside it."""
    change = r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"
    return candidates.withColumns(
        {
            "length": F.length("value").cast("double"),
            "transitions": F.regexp_count("value", F.lit(change)) / F.length("value"),
            "digits": _share("[0-9]"),
            "upper": _share("[A-Z]"),
            "readable": F.greatest("coverage", _share(f"(?i){DICTIONARY}")),
            "path": _share("[/_-]"),
            "in_address": (F.col("before").rlike(r"(?:[@.]|://\S*)$") | F.col("after").rlike("^[@.][A-Za-z0-9]")).cast("double"),
            "named": (F.col("before").rlike(CREDENTIAL_NAME) & ~_in_sentence()).cast("double"),
        }
    )


def form_label() -> Column:
    """1 for a secret, 0 for none, and null where form and surroundings leave a doubt."""
    mixed = F.col("value").rlike("[A-Za-z]") & F.col("value").rlike("[0-9]")
    plain = F.col("value").rlike("^[0-9+/_-]+$") | F.col("value").rlike(UUID) | (F.col("in_address") == 1) | (F.col("readable") > 0.3)
    return F.when(F.col("value").rlike(SERVICE_KEY) | ((F.col("named") == 1) & mixed & ~plain), 1.0).when((plain & (F.col("named") == 0)) | (F.col("value").rlike(WORD) & (F.col("coverage") > 0.8)), 0.0)


def label_by_form(candidates: DataFrame) -> DataFrame:
    """Labelled findings (label 1 secret, 0 not): the candidates whose form or surroundings leave no doubt."""
    return candidates.withColumn("label", form_label()).where("label is not null")


def as_passwords(findings: DataFrame) -> DataFrame:
    """The secrets of ``findings`` in forms that people choose: short, of letters or digits only, or with signs.

    With them among its examples, a forest doesn't take length or digits for
    what makes a value a secret where a credential name stands before it.
    """
    value = F.col("value")
    forms = F.array(
        F.left(value, F.lit(9)),
        F.translate(F.left(value, F.lit(12)), "0123456789", "ghjkmnpqrs"),
        F.regexp_replace(value, "[^0-9]", ""),
        F.concat(F.left(value, F.lit(4)), F.lit("$!"), F.right(value, F.lit(3))),
    )
    named = {"before": F.lit("password="), "after": F.lit(" "), "coverage": F.lit(0.0)}
    values = findings.where("label = 1").select("doc_id", "start", F.explode(forms).alias("value")).where("value != ''")
    return with_features(values.withColumns(named)).withColumn("label", F.lit(1.0))


def as_given_words(words: DataFrame) -> DataFrame:
    """Labelled examples from ``words`` (word) that follow a credential name: the word itself is no secret, but is one with digits, signs or other letters added.

    Each also stands in a sentence, as a word that the texts use nowhere else.
    """
    word = F.col("word")
    forms = F.array(word, F.concat(word, F.lit("2!")), F.concat(F.initcap(word), F.lit("7")), F.concat(word, F.reverse(word)))
    values = words.select("word", F.explode(forms).alias("value")).withColumn("label", (F.col("value") != word).cast("double"))
    named = {"before": F.lit("password="), "after": F.lit(" "), "coverage": F.when(F.endswith("value", F.reverse(word)) & (F.col("label") == 1), 0.0).otherwise(F.length("word") / F.length("value"))}
    unknown = {"before": F.lit("password: "), "after": F.lit(" and so"), "coverage": F.lit(0.0)}
    in_sentences = values.where((F.col("label") == 0) & F.col("value").rlike(WORD)).withColumns(unknown)
    return with_features(values.withColumns(named).unionByName(in_sentences))


def train(findings: DataFrame, sample_rows: int = 20_000, trees: int = 20) -> PipelineModel | None:
    """Random forest over labelled findings (label and the FEATURES); None without findings of both labels.

    At most about ``sample_rows`` findings of each label are used, chosen by a
    hash of their value; of equal values one counts for each kind of place.
    """
    findings = written(findings.select("value", "label", *FEATURES).dropDuplicates(["value", "named"]), "findings")
    counts = {r["label"]: r["count"] for r in findings.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample_rows / n))])
    sample = findings.where(F.pmod(F.xxhash64("value"), F.lit(1_000_000)) < share[F.col("label")] * 1_000_000)
    weighted = sample.withColumn("weight", F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, 1.0 / min(n, sample_rows))])[F.col("label")])
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=7, featureSubsetStrategy="sqrt", weightCol="weight", minWeightFractionPerNode=0.001)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(weighted)


def find_secrets(docs: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """(doc_id, start, length, value, probability) of every secret in ``docs`` (doc_id, text, ...).

    Without a ``model``, one is trained on the candidates of ``docs`` whose
    form leaves no doubt; where they don't show both secrets and others,
    undoubted secrets and named values are returned.  An ordinary word of the
    texts is no secret, even after a credential name; a key in the form of a
    known service always is one.  Each occurrence is a row, also in repeated
    rows.  Null and empty texts have none; other columns are ignored.
    """
    found = written(find_candidates(docs), "candidates")
    words = written(ordinary_words(docs, found), "words")
    candidates = written(with_features(with_coverage(found, words)), "candidates")
    if model is None:
        labelled = label_by_form(candidates)
        examples = [labelled, as_passwords(labelled), as_given_words(words)]
        model = train(reduce(DataFrame.unionByName, [e.select("value", "label", *FEATURES) for e in examples]))
    if model is None:
        judged = candidates.withColumn("probability", F.coalesce(form_label(), "named"))
    else:
        likely = vector_to_array("probability")[1]
        judged = model.transform(candidates).withColumn("probability", F.when(F.col("value").rlike(SERVICE_KEY), 1.0).otherwise(likely))
    return judged.where("probability >= 0.5").select("doc_id", "start", F.length("value").alias("length"), "value", "probability")


def redact(docs: DataFrame, secrets: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` (doc_id, text, ...) with each of ``secrets`` (doc_id, start, length, value) in its text replaced by ``mark``.

    A value that can't be an ordinary word is also replaced wherever else it
    stands in the text.  Only texts that hold a possible credential are moved
    for it.  Rows that share a doc_id, or have none, share their secrets.
    """
    held = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    found = secrets.groupBy(F.col("doc_id").alias("secret_doc_id")).agg(F.collect_set(F.struct("start", "length", "value")).alias("secrets"))
    some = docs.where(held).join(found, F.col("doc_id").eqNullSafe(F.col("secret_doc_id")), "left")
    here = F.filter(F.array_sort("secrets"), lambda s: F.substr("text", s["start"] + 1, s["length"]) == s["value"])
    ends = F.concat(F.array(F.lit(0)), F.transform("secrets_here", lambda s: s["start"] + s["length"]))
    starts = F.concat(F.transform("secrets_here", lambda s: s["start"]), F.array(F.length("text")))
    between = F.zip_with(ends, starts, lambda end, start: F.substr("text", end + 1, start - end))
    no_word = lambda v: (F.length(v) >= 16) | ((F.length(v) >= 8) & v.rlike("[^A-Za-z]"))
    values = F.filter(F.array_distinct(F.transform("secrets", lambda s: s["value"])), no_word)
    longest_first = F.array_sort(values, lambda a, b: F.length(b) - F.length(a))
    text = F.aggregate(longest_first, F.array_join(between, mark), lambda t, v: F.replace(t, v, F.lit(mark)))
    clean = some.withColumn("secrets_here", here).withColumn("text", F.when(F.col("secrets").isNull(), F.col("text")).otherwise(text))
    return docs.where(~held).unionByName(clean.select(docs.columns))
