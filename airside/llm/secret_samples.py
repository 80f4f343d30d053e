"""Generate training samples for the secret scan without manual labelling.

Ordinary identifiers are built from templates over a small vocabulary, and random strings are
encoded hashes. These synthetic samples are corpus-independent. Long words from the corpus are added
so that text in its languages is not flagged.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.llm.corpus import whole_text
from airside.sources.literals import literal_array

# Words that are common in source code and URLs.
WORDS = """
abstract access account adapter add address application array async attribute backup base binary
block body box buffer build bytes cache callback change channel check child class client close code
column command common component config connection content context control copy count create current
data debug default delete description display document download element empty encoded engine entry
error event exception execute export factory field file filter final flow format frame function get
graph group handler hash header helper host image index info input instance interface item job key
label layout length level library link list listener load local manager map max message method mode
module name network new next node null number object of offset option output package page parser
path policy private process project property provider public query queue range read remove report
request resource response result row schema search security server service session set size source
spec start state stream string style system table task test text thread time to type update upload
user util value version view window with worker write
""".split()

# Acronyms that stay uppercase in identifiers.
ACRONYMS = """
AES API ASCII CPU CSS CSV DB DNS DOM GPU HTML HTTP HTTPS ID IO IP JDBC JPEG JSON LDAP MD5 OS PDF
PKCS PNG RGB RPC RSA SDK SHA256 SMTP SQL SSH SSL SVG TCP TLS UI URI URL UTF8 UUID X509 XML
""".split()

# Sequences that repeat in underlines, table borders, form blanks and placeholders.
FILLERS = [
    *"-_=+/",
    "-+",
    "----+",
    "-=",
    "_-",
    "_/",
    *string.ascii_letters,
    *string.digits,
]

SAMPLES_PER_CLASS = 6000

# A word in prose that approaches or exceeds the minimum token length scored by the models.
LONG_WORD_PATTERN = (
    r"""(?:\A|[\s("])([A-Za-z][a-z]{11,}+|[A-Z]{12,}+)(?![^\s.,;:!?)"])"""
)


def generate_synthetic_samples(spark: SparkSession) -> DataFrame:
    """Generate identifiers, paths, dividers and random strings as ``(sample, is_random)`` rows."""

    def choose_by_hash(choices: Column, salt: int) -> Column:
        return choices[
            F.pmod(F.xxhash64("id", F.lit(salt)), F.size(choices)).cast("int")
        ]

    template_columns = {
        "a": choose_by_hash(literal_array(WORDS, "string"), 0),
        "b": choose_by_hash(literal_array(WORDS, "string"), 1),
        "c": choose_by_hash(literal_array(WORDS + ACRONYMS, "string"), 2),
        "acronym": choose_by_hash(literal_array(ACRONYMS, "string"), 3),
        "filler": choose_by_hash(literal_array(FILLERS, "string"), 4),
        "day": F.expr("DATE '2010-01-01' + int(id)"),
        "digest": F.sha1(F.col("id").cast("string")),
    }
    ordinary_exprs = [
        *(
            f"lower(concat_ws('{separator}', a, c, b))"
            for separator in ("", "_", "-", "/")
        ),
        "upper(concat_ws('_', a, c, b))",
        "upper(a || b)",
        "a || initcap(b) || initcap(c)",
        "concat_ws('-', initcap(a), initcap(c), initcap(b))",
        "acronym || initcap(c) || initcap(a)",
        "initcap(a) || acronym || initcap(b)",
        "initcap(a) || initcap(c) || if(id % 3 = 0, string(id % 10), '') || initcap(b)",
        "concat_ws('_', a, b, if(id % 3 = 0, string(day), string(id % 97)))",
        "repeat(filler, 12)",
    ]
    base64_expr = "base64(unhex(digest))"
    alnum_expr = f"translate({base64_expr}, '+/=', '')"
    random_exprs = [
        *(
            "digest",
            "upper(digest)",
            base64_expr,
            f"translate({base64_expr}, '+/=', '-_')",
        ),
        *(alnum_expr, f"upper({alnum_expr})", f"lower({alnum_expr})"),
    ]

    def build_sample(exprs: list[str], is_random: bool) -> Column:
        sample = choose_by_hash(F.expr(f"array({', '.join(exprs)})"), 5)
        return F.struct(sample.alias("sample"), F.lit(is_random).alias("is_random"))

    inputs = spark.range(SAMPLES_PER_CLASS, numPartitions=1).withColumns(
        template_columns
    )
    return inputs.select(
        F.inline(
            F.array(
                build_sample(ordinary_exprs, False), build_sample(random_exprs, True)
            )
        )
    )


def samples_from_corpus(docs: DataFrame) -> DataFrame:
    """Union :func:`generate_synthetic_samples` with the corpus's long words, tagged by ``origin``.

    Null, empty and non-Latin texts contribute no samples.
    """
    words = F.explode(
        F.array_distinct(F.regexp_extract_all(whole_text(), F.lit(LONG_WORD_PATTERN)))
    )
    corpus_samples = docs.select(words, F.lit(False), F.lit("corpus"))
    return (
        generate_synthetic_samples(docs.sparkSession)
        .withColumn("origin", F.lit("standard"))
        .union(corpus_samples)
    )
