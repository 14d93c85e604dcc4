"""Generate annotated training texts by inserting synthetic values into corpus passages.

Corpora come without PII annotations. Each kind of PII is paired here with similar-looking hard
negatives, so a detector has to learn the format and context details that distinguish them. All
values are randomly generated, not taken from real people.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    explode,
    get,
    greatest,
    left,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from ticketmill.llm.pii.candidates import CONTEXT_CHARS

# Template placeholders. Each is replaced by a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "*": string.digits + "abcdef",
    "~": string.ascii_letters + string.digits,
}
_PHONE_PREFIXES = ("Tel. ", "phone: ", "call me on ", "fax ", "Telefon ", "mobile ")
_SECRET_PREFIXES = (
    "password=",
    'token = "',
    "api_key: ",
    "Bearer ",
    "the secret is ",
    "pwd='",
)
_NUMBER_PREFIXES = ("", "order ", "invoice: ", "ref=", "ticket no. ")
# Entries are (kind, value templates, possible prefixes). A kind of None marks negative examples.
_EXAMPLE_TEMPLATES = (
    (
        "email",
        ("????? [at] ?????? [dot] com", "???.????? at ???? dot org"),
        ("", "mail: "),
    ),
    (
        "email",
        ("?????##(at)????(dot)??", "???? @ ????? dot co dot uk"),
        ("", "write to "),
    ),
    (
        "ip",
        ("2001:db8:****:****:****:****:****:****", "2a0*:***:****::***"),
        ("", "host "),
    ),
    (
        "card",
        ("4### #### #### ####", "5###-####-####-####", "4" + "#" * 15),
        ("card ", "Visa: "),
    ),
    (
        "phone",
        ("(%##) %##-####", "%##-%##-####", "%##.%##.####"),
        ("", "", *_PHONE_PREFIXES[:2]),
    ),
    ("phone", ("0% ## ## ## ##", "0%# #### ####"), ("", *_PHONE_PREFIXES[2:4])),
    ("phone", ("%#########", "%## ### ###", "%##-####"), _PHONE_PREFIXES),
    ("account", ("%##-##-####",), ("", "", "SSN: ", "social security number ")),
    (
        "account",
        ("DE## #### #### #### #### ##", "GB##^^^^" + "#" * 14),
        ("", "IBAN ", "account: "),
    ),
    (
        "secret",
        ("#" + "*" * 17, "#" + "*" * 39, "~" * 12 + "#", "#" + "~" * 31),
        _SECRET_PREFIXES,
    ),
    (
        "secret",
        ("AKIA%" + "^" * 15, "ghp_#" + "~" * 35, "sk-#" + "~" * 31),
        ("", "", "key="),
    ),
    (
        None,
        ("##", "####", "#" * 7, "%#########", "#" * 13, "4" + "#" * 15),
        _NUMBER_PREFIXES,
    ),
    (
        None,
        ("#### #### #### ####", "^^^-20##-######", "INC" + "#" * 12),
        _NUMBER_PREFIXES[:3],
    ),
    (
        None,
        ("20##-0%-1#", "1#.0%.20##", "1#-0%-19##", "19##-20##", "1#:3#:4#"),
        ("", "date: "),
    ),
    (None, ("%.#.%###.###", "1#.#.1####.####"), ("", "version ", "build ")),
    (None, ("978-#-##-######-#", "978##########"), ("", "ISBN ")),
    (
        None,
        ("%## ### ###", "%.###.###", "%##-####", "##.######", "## ## ## ##"),
        ("", "total: "),
    ),
    (
        None,
        ("#" + "*" * 17, "#" + "*" * 39, "#" + "*" * 63),
        ("", "commit ", "checksum="),
    ),
    (
        None,
        ("????????_?????_#", "???/?????/20##/??????", "?????-??-????-##"),
        ("", "name = "),
    ),
)


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` texts, each with a ``doc_id`` and its ground-truth ``spans``.

    Each text is a passage with a value inserted in the middle. Passages are taken at random offsets
    from a random sample of at most ``n_examples`` documents, with digits and ``@`` signs blanked
    out. They are reused if the corpus is small, and omitted if it is empty.
    """
    variants = [
        (kind, template, prefix)
        for kind, templates, prefixes in _EXAMPLE_TEMPLATES
        for template in templates
        for prefix in prefixes
    ]
    kind, template, prefix = (
        get(lit(list(values)), (col("id") % len(variants)).cast("int"))
        for values in zip(*variants)
    )
    context_chars = lit(CONTEXT_CHARS)
    start = length("left")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    passage = col("passage")
    step = greatest(size("passages"), lit(1)).alias("step")
    return (
        _sample_passages(docs, n_examples, seed)
        .select(step, posexplode_outer("passages").alias("first", "passage"))
        .withColumn(
            "id", explode(sequence(zeroifnull("first"), lit(n_examples - 1), "step"))
        )
        .select(
            "id",
            kind.alias("kind"),
            concat_ws(" ", left(passage, context_chars), prefix).alias("left"),
            _fill_template(template, xxhash64(lit(seed), "id")).alias("value"),
            concat_ws(" ", lit(""), right(passage, context_chars)).alias("right"),
        )
        .select(
            col("id").cast("long").alias("doc_id"),
            concat("left", "value", "right").alias("text"),
            F.filter(array(span), lambda x: x.kind.isNotNull()).alias("spans"),
        )
    )


def _sample_passages(docs: DataFrame, max_passages: int, seed: int) -> DataFrame:
    """Return a single row with an array of at most ``max_passages`` sampled ``passages``."""
    sample_key = xxhash64(lit(seed), "doc_id", "text")
    start = pmod(sample_key, length("text") + 1).cast("int")
    excerpt = substring("text", start, 2 * CONTEXT_CHARS)
    excerpts = docs.select(sample_key.alias("draw"), excerpt.alias("excerpt"))
    passage = struct("draw", regexp_replace("excerpt", "[0-9@]", " ").alias("passage"))
    sorted_passages = sort_array(collect_list(passage))["passage"]
    return (
        excerpts.orderBy("draw")
        .limit(max_passages)
        .agg(sorted_passages.alias("passages"))
    )


def _fill_template(template: Column, row_seed: Column) -> Column:
    alphabets = create_map(
        *(lit(part) for entry in _ALPHABETS.items() for part in entry)
    )

    def sample_char(symbol: Column, position: Column) -> Column:
        alphabet = coalesce(try_element_at(alphabets, symbol), symbol)
        index = pmod(xxhash64(row_seed, position), length(alphabet)).cast("int")
        return substring(alphabet, index + 1, 1)

    return array_join(transform(split(template, ""), sample_char), "")
