"""Finds credentials in texts: patterns propose candidates, a random forest drops false ones."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.sources.storage import bounded_broadcast

# A run of 16 or more characters that keys and tokens consist of.
VALUE = r"[A-Za-z0-9+/_-]{16,}={0,2}"
# Any value assigned to a credential word, quoted or up to the next blank, and the password of a URL: (before)(value).
ASSIGNED = (r"""(?i)((?:token|secret|passw|passphrase|pwd|api.?key|access.?key|private.?key|credential|auth(?!or))\w*["']?\s*"""
            r"""(?::=|=>|[:=])\s*(?:(?:bearer|basic)\s+)?["']?)("""
            r"""(?<=")(?!")[^"\\\n]*+(?:\\.[^"\\\n]*+)*+(?=")|(?<=')(?!')[^'\\\n]*+(?:\\.[^'\\\n]*+)*+(?=')|"""
            r"""[^\s"']\S*(?<![,;"']))["']?""")
URL_PASSWORD = r"(://[^\s/:@]*:)([^\s/]+)@"
# Values that are also masked where nothing before them tells that they are secret.
DISTINCTIVE = r"^(?=.*[^A-Za-z]).{8,}$"
SECRET_WORDS = r"(?i)(token|secret|passw|passphrase|pwd|api.?key|access.?key|private|credential|bearer|auth|://[^\s/:@]*:$)"
# Variables, calls, placeholders and masks that stand where a credential could.
REFERENCE = r"(?i)^[\[<{$%(]|[(\[]|\*{3}|x{4}|^\w+\.[a-z_.]+$|^(none|null|nil|true|false|undefined)\W*$"
HARMLESS_WORDS = r"(?i)(sha\d*|commit|checksum|digest|md5|uuid|revision|build|etag|hash|example|file|path|see|url)\b"
DICTIONARY = ["test", "example", "sample", "user", "name", "file", "path", "index", "image", "data", "value", "config",
              "service", "request", "response", "handler", "manager", "public", "static", "version", "content", "with",
              "from", "that", "this", "tion", "ment", "ing", "the", "and", "com", "org", "http", "www", "src", "lib"]
FEATURES = ["size", "digits", "upper", "changes", "dictionary", "slashes", "secret_word", "harmless_word", "assigned",
            "symbols", "kinds", "literal", "reference"]

# Findings made up for training, none of them real: (text before, value, whether it is a secret).
LABELLED = [
    ("token = \"", "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432", 1), ("api_key: ", "Zk3vQ9xT7mB2nL5pR8sW1yC4", 1),
    ("password=", "hT79xQm2Lz8Vb4Nc6", 1), ("secret = '", "b1946ac92492d2347c6235b4d2611184", 1),
    ("Authorization: Bearer ", "mF9B5f41JqM2kLx8Tz3Rw7Yp", 1), ("access_key = ", "QX7ZP2MN5KD8RT4WLB6C", 1),
    ("auth_token: ", "7c4a8d09ca3762af61e59520943dc26494f8941b", 1), ("my token ", "e10adc3949ba59abbe56e057f20f883e", 1),
    ("commit ", "3b18e512dba79e4c8300dd08aeb37f8e728b8dad", 0), ("sha1: ", "a94a8fe5ccb19ba61c4c0873d391e987982fbbd3", 0),
    ("checksum = ", "5d41402abc4b2a76b9719d911017c592", 0), ("uuid: ", "123e4567-e89b-12d3-a456-426614174000", 0),
    ("see ", "src/main/resources/config/index", 0), ("file = ", "images/public/static/content", 0),
    ("the ", "internationalization", 0), ("class ", "RequestHandlerManagerService", 0), ("card ", "4111111111111111", 0),
    ("token = ", "example_token_value_test", 0), ("password: ", "----------------------", 0), ("und ", "geschwindigkeitsbegrenzung", 0),
    ("a ", "================", 0), ("call ", "00441632960961123", 0), ("of ", "thereeringstionander", 0), ("x ", "well-known-user-name", 0),
    ("password: ", "hunter2!", 1), ("://admin:", "s3cr3t", 1), ("://root:", "P@ssw0rd!", 1), ("pwd=", "x7#Kq9$", 1),
    ("password=\"", "letmein", 1), ("://bob:", "swordfish", 1), ("PASSWORD=", "Qwerty!2024", 1), ("token: ", "ab12-cd34", 1),
    ("passwd = \"", "m&n8@zz", 1), ("auth = '", "Zx9#pL2", 1), ("secret = \"", "k!tt3n$", 1), ("passphrase: \"", "seven green boats", 1),
    ("://app:", "pa55&word", 1), ("password = '", "dragon", 1), ("password = ", "blue42", 1), ("pwd: ", "R2d2@c3po", 1),
    ("password: ", "required", 0), ("password = ", "None", 0), ("token: ", "string", 0), ("secret = ", "true", 0),
    ("password=", "$PASSWORD", 0), ("password: ", "********", 0), ("token = \"", "[SECRET]", 0), ("token = ", "get_token()", 0),
    ("password = ", "os.environ['PW']", 0), ("secret: ", "the", 0), ("tokens: ", "500", 0), ("passwords: ", "should", 0),
    ("password = \"", "<password>", 0), ("auth: ", "basic", 0), ("credentials: ", "see", 0), ("token=", "self.token", 0),
    ("password: ", "{{password}}", 0), ("://user:", "[SECRET]", 0), ("://user:", "${PASSWORD}", 0), ("secret: ", "patience.", 0),
]


def _share(column: str, pattern: str) -> F.Column:
    return F.length(F.regexp_replace(column, pattern, "")) / F.length(column)


def with_features(found: DataFrame) -> DataFrame:
    """Adds the forest's inputs to ``value`` and the text ``before`` it."""
    changes = r"(?<=[a-z])(?=[0-9A-Z])|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Z])(?=[0-9])"
    flag = lambda pattern: F.col("before").rlike(pattern).cast("double")
    return found.withColumns({
        "size": F.length("value").cast("double"), "digits": _share("value", "[^0-9]"), "upper": _share("value", "[^A-Z]"),
        "changes": F.regexp_count("value", F.lit(changes)) / F.length("value"),
        "dictionary": 1 - _share("value", "(?i)" + "|".join(DICTIONARY)), "slashes": _share("value", "[^/_=-]"),
        "secret_word": flag(SECRET_WORDS), "harmless_word": flag(HARMLESS_WORDS), "assigned": flag("[=:]"),
        "symbols": _share("value", "[A-Za-z0-9/_=-]"), "literal": flag("[\"']$|://[^\\s/:@]*:$"),
        "kinds": sum(F.col("value").rlike(kind).cast("double") for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")),
        "reference": F.col("value").rlike(REFERENCE).cast("double")})


def train_forest(spark: SparkSession, labelled: DataFrame | None = None, trees: int = 30) -> RandomForestClassificationModel:
    """Trains on findings with ``before``, ``value`` and ``label`` (0 or 1), by default LABELLED."""
    if labelled is None:
        labelled = spark.createDataFrame(LABELLED, "before string, value string, label int")
    rows = with_features(labelled).withColumn("label", F.col("label").cast("double"))
    return RandomForestClassifier(numTrees=trees, maxDepth=5, seed=7, featureSubsetStrategy="onethird").fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))


def _key() -> F.Column:
    """Rows are told apart by their id, and those without one by their text."""
    return F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("print")).alias("_key")


def _told(pattern: str) -> F.Column:
    """The text's matches of a pattern with two groups, as ``before`` and ``value``."""
    return F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), lambda m: F.struct(
        F.regexp_extract(m, pattern, 1).alias("before"), F.regexp_extract(m, pattern, 2).alias("value")))


def _findings(docs: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    words = docs.select(_key(), F.split("text", r"\s+").alias("words"))
    long_ones = F.filter(F.transform("words", lambda w, i: F.when(F.length(w) >= 16, i)), lambda i: i.isNotNull())
    near = words.select("_key", "words", F.explode(long_ones).alias("i")).select(
        "_key", F.expr("words[i]").alias("word"), F.expr("array_join(slice(words, greatest(i - 1, 1), least(i, 2)), ' ')").alias("left"))
    runs = near.select("_key", "word", "left", F.explode(F.regexp_extract_all("word", F.lit(VALUE), F.lit(0))).alias("value")).select(
        "_key", F.concat("left", F.lit(" "), F.expr("left(word, instr(word, value) - 1)")).alias("before"), "value", F.lit(False).alias("told"))
    assigned = docs.select(_key(), F.explode(F.concat(_told(ASSIGNED), _told(URL_PASSWORD))).alias("m")).select("_key", "m.before", "m.value", F.lit(True).alias("told")).where(
        (F.trim("value") != "") & ~F.col("value").rlike(f"^{VALUE}$"))
    scored = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(runs.union(assigned))))
    return scored.select("_key", "before", "value", "told", vector_to_array("probability")[1].alias("probability")).withColumn(
        "is_secret", F.col("probability") >= 0.5)


def secret_findings(docs: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """All candidates: ``doc_id``, ``before``, ``value``, ``probability`` and ``is_secret`` (from 0.5 on).

    Candidates are long runs of key characters, all values assigned to a credential word
    and the passwords of URLs. Whole texts are searched. Null and empty texts have none.
    """
    return _findings(docs, forest).select("_key.doc_id", "before", "value", "probability", "is_secret")


def without_secrets(docs: DataFrame, forest: RandomForestClassificationModel, mask: str = "[SECRET]") -> DataFrame:
    """Replaces every secret in ``text`` by ``mask`` and adds ``n_secrets``, the different ones of the document.

    Rows and other columns stay; rows that share an id lose the secrets of all of them,
    rows without an id their own. Short or purely alphabetic values could be ordinary words
    elsewhere, so they are masked only where they are assigned.
    """
    bound = F.col("told") & ~F.col("value").rlike(DISTINCTIVE)
    found = F.struct("value", F.when(bound, F.concat("before", "value")).otherwise(F.col("value")).alias("old"),
                     F.when(bound, F.concat("before", F.lit(mask))).otherwise(F.lit(mask)).alias("new"))
    secrets = _findings(docs, forest).where("is_secret").groupBy("_key").agg(
        F.array_sort(F.collect_set(found), lambda a, b: F.length(b["old"]) - F.length(a["old"])).alias("_secrets"))
    joined = docs.withColumn("_key", _key()).join(bounded_broadcast(secrets, "secrets"), "_key", "left")
    masked = F.aggregate("_secrets", F.col("text"), lambda text, s: F.replace(text, s["old"], s["new"]))
    whole = F.filter("_secrets", lambda s: ~F.exists("_secrets", lambda t: (t["value"] != s["value"]) & F.contains(t["value"], s["value"])))
    return joined.withColumns({"text": F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(masked),
                               "n_secrets": F.when(F.col("_secrets").isNull(), 0).otherwise(
                                   F.size(F.array_distinct(F.transform(whole, lambda s: s["value"]))))}).select(
        *docs.columns, *(["n_secrets"] if "n_secrets" not in docs.columns else []))
