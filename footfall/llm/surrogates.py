"""Pseudonymize PII with keyed, format-preserving surrogates, using only DataFrame functions.

A model trained on the output still sees the format of an address or a card number, and can tell
when two mentions refer to the same entity, but learns no real values.
"""

import hashlib
import hmac
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    inline,
    left,
    length,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from footfall.llm import entities
from footfall.llm.columns import document_key, join_lookup
from footfall.operators.joins import join_salted
from footfall.sources.scratch import materialize

# Consonants and vowels used to generate words, by script. Other scripts fall back to Latin.
LETTERS = {
    "Cyrillic": ("бвгдзклмнпрстфх", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αειου"),
    "Latin": ("bcdfghjklmnprstvz", "aeiou"),
}

# After this many collisions a format is considered exhausted, and the surrogate may be longer.
FORMAT_PRESERVING_ATTEMPTS = 6
MAX_ATTEMPTS = 64


def with_surrogates(documents: DataFrame, secret_key: str) -> DataFrame:
    """Replace names, email and network addresses, phone, bank and id numbers and secrets in `text`.

    Across the corpus, all spellings of an entity map to one surrogate, distinct entities map to
    distinct surrogates, and no surrogate is a real entity in the corpus. The exception is given
    names: there are few of them, so they are permuted within their script and gender. A surrogate
    matches the format, case and script of each mention. The output is deterministic for a given
    `secret_key` and corpus.

    Adds or replaces `surrogates`, a list of `kind` and `text` in order of appearance; other columns
    are preserved. A text that is null or has no PII is unchanged and gets an empty list. Ids may be
    null or duplicated. Detected entities are persisted in the session's checkpoint directory.

    Only documents that match the PII prefilter are searched and shuffled. `documents` is evaluated
    three times, so it must be deterministic.
    """
    is_candidate = entities.matches_prefilter(col("text"))
    candidates = documents.filter(is_candidate)
    unchanged = documents.filter(~is_candidate).withColumn("surrogates", array())

    mentions = materialize(_extract_mentions(candidates))
    surrogate_mapping = assign_surrogates(
        mentions.select("kind", "identity").distinct(), secret_key
    )
    replacement_text = concat(
        "lead", _match_mention_format(col("surrogate"), col("body")), "tail"
    )
    replacement = struct("position", "kind", replacement_text.alias("text"))
    mapped_mentions = join_salted(
        mentions, surrogate_mapping, ["kind", "identity"], "inner", spread_by="key"
    )
    replacements_by_doc = mapped_mentions.groupBy("key").agg(
        sort_array(collect_set(replacement)).alias("replacements"),
        collect_set("name").alias("names"),
    )

    joined, lookup_col = join_lookup(candidates, document_key(), replacements_by_doc)
    replacements = col(lookup_col)["replacements"]
    segments = split("text", entities.build_mention_pattern(col(lookup_col)["names"]))
    parts = zip_with(
        segments,
        replacements,
        lambda segment, repl: concat_ws("", segment, repl["text"]),
    )
    surrogates = transform(replacements, lambda repl: repl.dropFields("position"))
    text = when(replacements.isNull(), col("text")).otherwise(array_join(parts, ""))
    updated_columns = {"text": text, "surrogates": coalesce(surrogates, array())}
    return joined.withColumns(updated_columns).drop(lookup_col).union(unchanged)


def assign_surrogates(distinct_entities: DataFrame, secret_key: str) -> DataFrame:
    """Add a `surrogate` to each distinct `kind` and `identity`.

    Each entity's candidate is derived from the secret key. A candidate is rejected if it collides
    with a real entity, an assigned surrogate, or the candidate of an entity that sorts first.
    Entities with a rejected candidate are retried.
    """
    distinct_entities = materialize(distinct_entities)
    is_given_name = col("kind") == "given_name"
    given_name_mapping = distinct_entities.filter(is_given_name).withColumn(
        "surrogate", _substitute_given_name(secret_key)
    )
    pending = distinct_entities.filter(~is_given_name)
    mappings = [given_name_mapping]
    reserved = pending.select("kind", col("identity").alias("surrogate"))
    for attempt in range(MAX_ATTEMPTS):
        seeded = pending.withColumn("seed", _keyed_hash(secret_key, attempt))
        candidates = seeded.select(
            "kind", "identity", _generate_candidate(attempt).alias("surrogate")
        )
        by_surrogate = candidates.unionByName(
            reserved, allowMissingColumns=True
        ).groupBy("kind", "surrogate")
        selected_identity = when(count("identity") == count("*"), F.min("identity"))
        accepted = materialize(
            by_surrogate.agg(selected_identity.alias("identity")).dropna()
        )
        mappings.append(accepted)
        reserved = reserved.union(accepted.drop("identity"))
        pending = materialize(pending.join(accepted, ["kind", "identity"], "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, mappings)
    raise ValueError(
        f"Too few unused values are left for entities of kind {pending.first().kind}"
    )


def _extract_mentions(documents: DataFrame) -> DataFrame:
    names = entities.extract_name_words(col("text"))
    with_names = documents.select(
        document_key().alias("key"), "text", names.alias("names")
    )
    matches = regexp_extract_all(
        "text", entities.build_mention_pattern(col("names")), 0
    )
    mentions = with_names.select(
        "key", "names", posexplode(matches).alias("position", "mention")
    )
    mention_struct = entities.parsed(col("mention"), col("names"))
    name = when(array_contains("names", col("mention")), col("mention"))
    parsed = mentions.select(
        "key", "position", name.alias("name"), inline(array(mention_struct))
    )
    return parsed.withColumn("identity", entities.identity(col("kind"), col("body")))


def _keyed_hash(secret_key: str, attempt: int) -> Column:
    """Return the HMAC-SHA256 of an entity and the attempt number."""
    key_block = hashlib.sha512(secret_key.encode()).digest()
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key_block)) for pad in (0x36, 0x5C)
    )
    message = concat_ws("\n", "kind", "identity", lit(attempt)).cast("binary")
    return sha2(concat(outer_key, unhex(sha2(concat(inner_key, message), 256))), 256)


def _substitute_given_name(secret_key: str) -> Column:
    """Map a given name to the next of the same script and gender in a keyed cyclic permutation."""
    pairs = []
    for names in entities.GIVEN_NAMES.values():
        permuted = sorted(
            names,
            key=lambda name: hmac.digest(secret_key.encode(), name.encode(), "sha256"),
        )
        pairs += zip(permuted, permuted[1:] + permuted[:1], strict=True)
    return str_to_map(lit(",".join(map(":".join, pairs))))[col("identity")]


def _generate_candidate(attempt: int) -> Column:
    kind, identity = col("kind"), col("identity")
    pad_length = max(attempt + 1 - FORMAT_PRESERVING_ATTEMPTS, 0)
    pad_char = when(kind == "surname", right(identity, lit(1))).otherwise("0")
    template = split(concat(identity, repeat(pad_char, pad_length)), "")
    randomized = array_join(transform(template, _randomize_character), "")
    # Preserve the first digit, which identifies the card network.
    card_payload = concat(left(identity, lit(1)), substr(randomized, lit(3)))
    return (
        when(kind == "ip_address", _randomize_ip_address(keep_widths=not pad_length))
        .when(kind == "card", _with_check_digit(card_payload))
        .when(
            kind == "iban",
            _build_iban(left(identity, lit(2)), substr(randomized, lit(5))),
        )
        .otherwise(randomized)
    )


def _randomize_character(character: Column, place: Column) -> Column:
    """Replace digits with digits, and letters with alternating same-script consonants and vowels."""
    is_secret = col("kind") == "secret"
    alphabet = (
        when(character.rlike(entities.NON_ALPHANUMERIC), character)
        .when(character.between("0", "9"), string.digits)
        .when(col("kind").isin("ipv6_address", "mac_address"), "abcdef")
        .when(is_secret & col("identity").rlike(r"^\p{XDigit}+$"), "abcdef")
        .when(is_secret, string.ascii_lowercase)
    )
    for script, (consonants, vowels) in LETTERS.items():
        matches_script = character.rlike(
            "." if script == "Latin" else rf"\p{{Is{script}}}"
        )
        alphabet = alphabet.when(
            matches_script, when(place % 2 == 0, consonants).otherwise(vowels)
        )
    return alphabet.substr(_seeded_random_int(place, length(alphabet)) + 1, lit(1))


def _randomize_ip_address(keep_widths: bool) -> Column:
    def randomize_octet(octet: Column, place: Column) -> Column:
        start, end = lit(0), lit(256)
        if keep_widths:
            bounds = lit([0, 10, 100, 256])
            start = bounds[length(octet) - 1]
            end = bounds[length(octet)]
        return (start + _seeded_random_int(place, end - start)).cast("string")

    return array_join(transform(split("identity", r"\."), randomize_octet), ".")


def _with_check_digit(digits: Column) -> Column:
    """Append the Luhn check digit to a card number."""

    def apply_luhn_weight(digit: Column, idx_from_right: Column) -> Column:
        value = digit.cast("int") * (2 - idx_from_right % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), apply_luhn_weight)
    total = aggregate(values, lit(0), lambda acc, value: acc + value)
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with valid mod-97 check digits from a country code and account number."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        digits = concat(remainder.cast("string"), conv(character, 36, 10))
        return digits.cast("int") % 97

    characters = split(concat(account, country, lit("00")), "")
    check_digits = 98 - aggregate(characters, lit(0), update_remainder)
    return format_string("%s%02d%s", country, check_digits, account)


def _seeded_random_int(place: Column, upper_bound: Column) -> Column:
    return pmod(xxhash64("seed", place), upper_bound).cast("int")


def _match_mention_format(surrogate: Column, body: Column) -> Column:
    """Format a surrogate's letters and digits to match the mention's separators and case."""
    surrogate_chars = regexp_replace(surrogate, entities.NON_ALPHANUMERIC, "")

    def substitute_character(character: Column, place: Column) -> Column:
        alnum_position = regexp_count(left(body, place + 1), lit(entities.ALPHANUMERIC))
        surrogate_char = surrogate_chars.substr(alnum_position, lit(1))
        return (
            when(character.rlike(entities.NON_ALPHANUMERIC), character)
            .when(character.rlike(r"\p{Lu}"), upper(surrogate_char))
            .otherwise(surrogate_char)
        )

    extra_chars = substr(
        surrogate_chars, regexp_count(body, lit(entities.ALPHANUMERIC)) + 1
    )
    formatted = concat(
        array_join(transform(split(body, ""), substitute_character), ""), extra_chars
    )
    return when(col("kind").isin("ip_address", "given_name"), surrogate).otherwise(
        formatted
    )
