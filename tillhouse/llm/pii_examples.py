"""Generate labelled sentences for training the PII model when no annotated text is available.

Synthetic values are placed between random words or injected into passages from the corpus.

In a format template, ``#`` is any digit, ``%`` a digit from 2 to 9, ``~`` a lowercase letter, ``^`` an uppercase
letter or digit, ``&`` a hex digit, and ``$`` the Luhn check digit.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import null_to_empty
from tillhouse.llm.pii_candidates import CUES, NON_PII_CUES, luhn_sum

# Formats that are PII regardless of context.
DISTINCTIVE_FORMATS = {
    "email": (
        *(
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~~.~~~~(at)~~~~~.org",
            "~~~~~ at ~~~~~ dot net",
        ),
        *("~~~~~ @ ~~~~~~.com", "~~~~~.##@~~~~#.example.com", "é~~~~@~~~~~~.fr"),
    ),
    "ip": (
        "2001:db8:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
        "fe80::&&&&:&&&&:&&&&:&&&&",
        "2001:db8::&&&&",
    ),
    "card": (
        *("4##############$", "5### #### #### ###$", "4###-####-####-###$"),
        *("4###.####.####.###$", "37## ###### ####$"),
    ),
    "phone": (
        *("(%##) %##-####", "%##-%##-####", "%##.%##.####", "+1 (%##) %##-####"),
        *(
            "+%# %## ### ####",
            "0%# #### ####",
            "0% ## ## ## ##",
            "0%##/######",
            "0%### ######",
        ),
    ),
    "national_id": ("%##-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##^^^^##############",
        "FR## #### #### #### #### #### ###",
    ),
    "secret": ("AKIA^^^^^^^^^^^^^^^^",),
}
# Formats that are PII only when preceded by a cue.
AMBIGUOUS_FORMATS = {
    "phone": ("%#########", "%## ### ###", "%##-####"),
    "national_id": ("%## ## ####",),
    "secret": (
        "&" * 18,
        "&" * 32,
        "&" * 40,
        "~^~~^~#~~^",
        "~~~~~~~~##",
        "~~~~~~#!",
        "~~_" + "^~" * 14,
    ),
}
# Words, code identifiers and function calls, which are not PII even after a secret cue.
WORDLIKE_FORMATS = (
    "~~~~~~~",
    "~~~~~~~~~~",
    "~~~~~~~~~~~~~",
    "~~~~~~~~.",
    "~~~~~~~_~~",
    "~~~~~~~~(~~~~)",
    "~~~~.~~~~~",
)
NON_PII_FORMATS = (
    *(
        "19##-0%-1#",
        "1#/0%/20##",
        "0%.0%.20##",
        "19##-20##",
        "1#:3#:2#",
        "20##-0%-1# 1#:2#",
        "%#.###.###",
    ),
    *(
        "978-#-###-#####-#",
        "3.##########",
        "#####-####",
        "%#######",
        "1###############",
        "9### #### #### ####",
    ),
    *(
        "## ## ## ## ## ##",
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
        "~~~~ at ~~~~~.~~~~~",
        "~~~~~~~~",
        "~~~~~~~~~~~~",
    ),
    *(
        "https://~~~~~~.org/~~~~/##",
        "AB## ^^^^ ^^^^",
        "~~~~~~-~~~~~-~~~~~~~-20##",
        "~~~~@#.#.#",
    ),
)

_ALPHABETS = {
    "#": string.digits,
    "%": string.digits[2:],
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "&": string.hexdigits[:16],
}
_PREFIXES = (
    "",
    "~~~~ ~~~~~~ ",
    "~~~~~ ~~~. ~~~~~~~, ",
    "~~~ ~~~~~\n",
    "~~~~~~ ~~~~ (",
    "~~~~ ~~~~~~: ",
    "~~~~ ####, ",
)
_CONNECTORS = (" ", ": ", " is ", " number ", " me on ")
_ASSIGNMENTS = ("=", ": ", ' = "', "='", " = ", " is ")
_SUFFIXES = ("", " ~~~~~ ~~~.", ", ~~~~ ~~", "\n~~~~~~", "; ## ~~~~")
_PASSAGE_CHARS = 160
# Captures a word long enough to be a secret candidate, and the whole words before and after it.
_WORD_CONTEXT_PATTERN = r"(?s)^\S*+\s(.{24,}?\s)(\S{6,}+)(\s.*)\s\S*+$"


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int, seed: int = 0
) -> DataFrame:
    """Generate sentences as ``text`` with labelled ``spans``. Each contains one PII value or hard negative."""
    null_columns = dict.fromkeys(
        ("opening", "word", "closing"), F.lit(None).cast("string")
    )
    return _build_examples(spark.range(num_rows).withColumns(null_columns), seed)


def generate_injected_examples(
    docs: DataFrame, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_rows`` document passages by hash and replace one word in each with a synthetic value.

    Any other PII-like text in a passage is a negative example, as is the original word after a secret cue.
    Passages containing a digit, ``@`` or ``=`` are skipped because they may hold real, unlabelled PII. Null,
    empty and very short texts produce no example. Duplicate passages with the same id produce identical examples.
    """
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    text = null_to_empty("text")
    start = (
        F.pmod(doc_hash, F.greatest(F.length(text) - _PASSAGE_CHARS, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    # Downsample first: the limit alone would send ``max_rows`` passages from every partition to a single task.
    sampled_df = docs.where(
        F.pmod(F.xxhash64(doc_hash), F.lit(max(docs.count(), 1))) < max_rows
    )
    passages = sampled_df.select(
        doc_hash.alias("id"),
        F.substr(text, start, F.lit(_PASSAGE_CHARS)).alias("passage"),
    )
    limited_df = passages.orderBy("id", "passage").limit(max_rows)
    valid_df = limited_df.where(
        F.col("passage").rlike(_WORD_CONTEXT_PATTERN)
        & ~F.col("passage").rlike("[0-9@=]")
    )
    parts = (
        F.regexp_extract("passage", _WORD_CONTEXT_PATTERN, group) for group in (1, 2, 3)
    )
    return _build_examples(
        valid_df.select("id", *parts).toDF("id", "opening", "word", "closing"), seed
    )


def _build_examples(passages: DataFrame, seed: int) -> DataFrame:
    """Build one example per ``id``, generating synthetic text for a null ``opening``, ``word`` or ``closing``."""
    cases = [
        (kind, template, "")
        for kind, templates in DISTINCTIVE_FORMATS.items()
        for template in templates
    ]
    for kind, templates in (*DISTINCTIVE_FORMATS.items(), *AMBIGUOUS_FORMATS.items()):
        cases += [(kind, template, CUES[kind]) for template in templates]
    for templates in (NON_PII_FORMATS, *AMBIGUOUS_FORMATS.values()):
        cases += [
            ("", template, cues)
            for template in templates
            for cues in ("", NON_PII_CUES)
        ]
    cases += [("", template, CUES["secret"]) for template in WORDLIKE_FORMATS]

    def hash_id(salt: str, *extra_cols: Column) -> Column:
        return F.xxhash64("id", F.lit(seed), F.lit(salt), *extra_cols)

    def choose(salt: str, choices: Column) -> Column:
        return F.get(choices, F.pmod(hash_id(salt), F.size(choices)).cast("int"))

    def fill_template(salt: str, template: Column) -> Column:
        alphabets = F.create_map(
            *(F.lit(part) for entry in _ALPHABETS.items() for part in entry)
        )

        def fill_char(symbol: Column, position: Column) -> Column:
            alphabet = F.coalesce(F.try_element_at(alphabets, symbol), symbol)
            char_index = F.pmod(
                hash_id(salt, position), F.greatest(F.length(alphabet), F.lit(1))
            )
            return F.substr(alphabet, char_index.cast("int") + 1, F.lit(1))

        return F.array_join(F.transform(F.split(template, ""), fill_char), "")

    cases_df = passages.withColumn(
        "case", F.split(choose("case", F.lit(list(map("\t".join, cases)))), "\t")
    )
    kind, template, cues = (F.col("case")[index] for index in range(3))
    is_assignment = template.isin(*AMBIGUOUS_FORMATS["secret"], *WORDLIKE_FORMATS)
    connector = F.when(
        is_assignment, choose("link", F.lit(list(_ASSIGNMENTS)))
    ).otherwise(choose("link", F.lit(list(_CONNECTORS))))
    cue = F.when(cues == "", "").otherwise(
        F.concat(choose("cue", F.split(cues, r"\|")), connector)
    )
    prefix = F.coalesce(
        "opening", fill_template("opening", choose("opening", F.lit(list(_PREFIXES))))
    )
    parts_df = cases_df.select(
        kind.alias("kind"),
        F.concat(prefix, cue).alias("opening"),
        F.coalesce(
            F.when(template.rlike("^~+$"), F.col("word")),
            fill_template("value", template),
        ).alias("value"),
        F.coalesce(
            "closing",
            fill_template("closing", choose("closing", F.lit(list(_SUFFIXES)))),
        ).alias("closing"),
    )

    check_digit = F.pmod(
        -luhn_sum(F.concat(F.regexp_replace("value", r"\D", ""), F.lit("0"))), F.lit(10)
    )
    start = F.length("opening")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts_df.select(
        F.concat(
            "opening",
            F.replace(F.col("value"), F.lit("$"), check_digit.cast("string")),
            "closing",
        ).alias("text"),
        F.filter(F.array(span), lambda labelled_span: labelled_span.kind != "").alias(
            "spans"
        ),
    )
