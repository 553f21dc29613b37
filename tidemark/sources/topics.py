"""Message-topic records: transport reader, CSV and JSON decoding, keyed publishing.

Decoding is kept apart from transport: the decoders take any DataFrame with
the record columns (``key, value, topic, partition, offset, timestamp``), so
the same code serves a Kafka stream, a replayed folder and a stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import (DATETIME_MS_TEXT, DATETIME_TEXT, SIGNED_INT_TEXT,
                                        UNSIGNED_DIGITS, strict_number)
from tidemark.functions.times import try_parse_utc

RECORD_COLUMNS = ("partition", "offset")


def read_topic(spark: SparkSession, options: dict[str, str], stream: bool = True) -> DataFrame:
    """Read a Kafka topic from the earliest offset (``options`` name servers and topic)."""
    reader = spark.readStream if stream else spark.read
    opts = {"startingOffsets": "earliest", **options}
    return reader.format("kafka").options(**opts).load() \
        .select(F.col("key").cast("string"), F.col("value").cast("string"), "topic",
                "partition", "offset", "timestamp", "timestampType")


def read_csv_topic(spark: SparkSession, options: dict[str, str], watermark: str = "5 seconds") -> DataFrame:
    """Transactions from a CSV topic read from the earliest offset, typed, with a watermark."""
    return valid_transactions(read_topic(spark, options, stream=True), watermark=watermark)


def write_keyed_messages(messages: DataFrame, options: dict[str, str],
                         checkpoint: str | None = None):
    """Publish ``key, value`` string messages to a Kafka topic with ``acks=all``.

    A table is written once; a stream is started with ``checkpoint`` and
    returned.  Kafka's producer batches and reuses connections per task.
    """
    opts = {"kafka.acks": "all", **options}
    cols = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if cols.isStreaming:
        return (cols.writeStream.format("kafka").options(**opts)
                .option("checkpointLocation", checkpoint).start())
    cols.write.format("kafka").options(**opts).save()
    return None


def decode_transactions(records: DataFrame, keep: tuple[str, ...] = RECORD_COLUMNS) -> DataFrame:
    """CSV ``account_id,amount,transaction_time`` records as typed rows with ``is_valid``.

    The value is split once, the fields typed in a second projection and
    checked in a third, so that each step is computed once per record.
    """
    split = records.select(*keep, F.split(F.col("value"), ",", -1).alias("__p"))
    fields = split.select(*keep, F.size("__p").alias("__n"),
                          *[F.get(F.col("__p"), i).alias(f"__f{i}") for i in range(3)])
    typed = fields.select(*keep, "__n",
                          strict_number(F.col("__f0"), "bigint", SIGNED_INT_TEXT).alias("account_id"),
                          strict_number(F.col("__f1"), "bigint", SIGNED_INT_TEXT).alias("amount"),
                          F.when(F.col("__f2").rlike(DATETIME_MS_TEXT),
                                 try_parse_utc("__f2", "yyyy-MM-dd HH:mm:ss.SSS"))
                          .alias("transaction_time"))
    ok = F.coalesce((F.col("__n") >= 3) & F.col("account_id").isNotNull()
                    & F.col("amount").isNotNull() & F.col("transaction_time").isNotNull(),
                    F.lit(False))
    flagged = typed.withColumn("is_valid", ok)
    return flagged.select(*keep, *[F.when(F.col("is_valid"), F.col(c)).alias(c)
                                   for c in ("account_id", "amount", "transaction_time")],
                          "is_valid")


def rejected_transactions(records: DataFrame) -> DataFrame:
    """Undecodable transaction records with their partition, offset and raw value (quarantine)."""
    split = decode_transactions(records, keep=("partition", "offset", "value"))
    return split.where(~F.col("is_valid")).select("partition", "offset", "value")


def valid_transactions(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """Only decodable transactions; on a stream, ``watermark`` (e.g. ``"5 seconds"``) is set."""
    rows = decode_transactions(records).where("is_valid").drop("is_valid")
    if watermark and rows.isStreaming:
        rows = rows.withWatermark("transaction_time", watermark)
    return rows


# Fields every payment message's ``data`` object carries, all JSON strings.
PAYMENT_FIELDS = ("msg_id", "address", "sdk_type", "itime", "phone", "email", "app_key",
                  "uid", "remote_ip", "rtime")
PAYMENT_NAME = "pay_log"
PHONE_PATTERN = r"\A1[3578][0-9]{9}\z"
EMAIL_PATTERN = r"\A[2468][1357][0-9]{5}@[A-Za-z0-9.-]+\z"


def _field(doc: Column, path: str) -> Column:
    return F.variant_get(doc, path, "string")


def with_whole_json(records: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the text as a variant; null unless all of it is one JSON value.

    Spark's parser stops after the first value.  Here the text becomes the first
    item of a list that ends with the text's own hash, so that nothing else can
    stand behind it.  The list is exploded as a single value, as Spark would
    otherwise parse it again for each field and filter that uses it.
    """
    mark = F.xxhash64(text).cast("string")
    both = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), mark, F.lit("]")))
    whole = F.try_variant_get("__both", "$[1]", "bigint") == F.xxhash64(text)
    return (records.select("*", F.explode(F.array(both)).alias("__both"))
            .withColumn(out, F.when(whole, F.variant_get("__both", "$[0]", "variant"))).drop("__both"))


def _is_string(doc: Column, path: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.variant_get(doc, path, "variant")) == "STRING", F.lit(False))


def classify_payments(records: DataFrame) -> DataFrame:
    """Tag every record ``valid``, ``skipped`` (another message name) or ``rejected``.

    A record must be a JSON object with ``msg_name`` and ``data``.  A
    ``pay_log`` record is valid when ``data`` holds every payment field as a
    JSON string, ``msg_id`` is decimal digits within 64 bits and ``itime`` is
    ``yyyy-MM-dd HH:mm:ss``.  Parsing uses Spark's variant type, so field
    types are checked without a Python round trip.
    """
    parsed = with_whole_json(records, "value", "__doc")
    doc = F.col("__doc")
    shape = F.schema_of_variant(doc)
    name = _field(doc, "$.msg_name")
    envelope = (doc.isNotNull() & shape.startswith("OBJECT")
                & _is_string(doc, "$.msg_name")
                & F.coalesce(F.schema_of_variant(F.variant_get(doc, "$.data", "variant")).startswith("OBJECT"),
                             F.lit(False)))
    fields_ok = F.lit(True)
    for f in PAYMENT_FIELDS:
        fields_ok = fields_ok & _is_string(doc, f"$.data.{f}")
    msg_id = strict_number(_field(doc, "$.data.msg_id"), "bigint", UNSIGNED_DIGITS)
    itime_text = _field(doc, "$.data.itime")
    itime = F.when(itime_text.rlike(DATETIME_TEXT),
                   try_parse_utc(itime_text, "yyyy-MM-dd HH:mm:ss"))
    status = (F.when(~F.coalesce(envelope, F.lit(False)), F.lit("rejected"))
              .when(name != PAYMENT_NAME, F.lit("skipped"))
              .when(fields_ok & msg_id.isNotNull() & itime.isNotNull(), F.lit("valid"))
              .otherwise(F.lit("rejected")))
    rtime_text = _field(doc, "$.data.rtime")
    phone = _field(doc, "$.data.phone")
    email = _field(doc, "$.data.email")
    return parsed.select(
        *records.columns,
        status.alias("status"),
        msg_id.alias("msg_id"),
        _field(doc, "$.data.uid").alias("uid"),
        _field(doc, "$.data.address").alias("address"),
        itime.alias("itime"),
        F.to_date(F.try_to_timestamp(rtime_text, F.lit("yyyy-MM-dd"))).alias("rtime"),
        F.coalesce(phone.rlike(PHONE_PATTERN), F.lit(False)).alias("phone_ok"),
        F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False)).alias("email_ok"),
        phone.alias("phone"),
        email.alias("email"),
    )


def rejected_payments(records: DataFrame) -> DataFrame:
    """Malformed payment records with their partition, offset and raw value (quarantine)."""
    return (classify_payments(records).where(F.col("status") == "rejected")
            .select("partition", "offset", "value"))


def valid_payments(records: DataFrame) -> DataFrame:
    """Typed payment rows of the valid records, re-deliveries included."""
    return (classify_payments(records).where(F.col("status") == "valid")
            .select("partition", "offset", "timestamp", "msg_id", "uid", "address", "itime",
                    "rtime", "phone_ok", "email_ok"))


def dedupe_payments(valid: DataFrame) -> DataFrame:
    """One row per ``msg_id``: the earliest delivery's partition, offset and uid, and the count.

    "Earliest" is the smallest ``(timestamp, partition, offset)``.  A
    map-side combined aggregate, so a re-delivered id costs one state row.
    """
    first = F.min_by(F.struct("partition", "offset", "uid"),
                     F.struct("timestamp", "partition", "offset"))
    return (valid.groupBy("msg_id").agg(first.alias("f"), F.count(F.lit(1)).alias("deliveries"))
            .select("msg_id", "f.partition", "f.offset", "f.uid", "deliveries"))


PROFILE = ("uid string, payments long, last_itime timestamp, last_id long, address string, phone string, "
           "phone_at struct<itime: timestamp, msg_id: long>, email string, email_at struct<itime: timestamp, msg_id: long>")


def payment_contacts(records: DataFrame) -> DataFrame:
    """Each delivery of a valid payment with its user's address, phone and email.

    ``phone`` and ``email`` are null where they don't have the form of one.
    """
    return (classify_payments(records).where(F.col("status") == "valid")
            .select("timestamp", "partition", "offset", "msg_id", "uid", "itime", "address",
                    F.when(F.col("phone_ok"), F.col("phone")).alias("phone"),
                    F.when(F.col("email_ok"), F.col("email")).alias("email")))


def first_deliveries(payments: DataFrame) -> DataFrame:
    """Each payment once, as its earliest delivery has it."""
    fields = F.struct(*[c for c in payments.columns if c != "msg_id"])
    return (payments.groupBy("msg_id").agg(F.min_by(fields, F.struct("timestamp", "partition", "offset")).alias("p"))
            .select("msg_id", "p.*"))


def payments_as_profiles(payments: DataFrame) -> DataFrame:
    """A profile for each payment alone, to be merged by ``merge_profiles``."""
    at = F.struct("itime", "msg_id")
    return payments.select(
        "uid", F.lit(1).cast("long").alias("payments"), F.col("itime").alias("last_itime"), F.col("msg_id").alias("last_id"),
        "address", "phone", F.when(F.col("phone").isNotNull(), at).alias("phone_at"),
        "email", F.when(F.col("email").isNotNull(), at).alias("email_at"))


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per user: payments added up, and the newest address, phone and email.

    A payment is newer if its ``itime`` is later or, at equal ``itime``, its ``msg_id`` is larger.
    """
    last = F.struct("last_itime", "last_id")
    return (profiles.groupBy("uid")
            .agg(F.sum("payments").alias("payments"), F.max(last).alias("last"), F.max_by("address", last).alias("address"),
                 F.max_by("phone", "phone_at").alias("phone"), F.max("phone_at").alias("phone_at"),
                 F.max_by("email", "email_at").alias("email"), F.max("email_at").alias("email_at"))
            .select("uid", "payments", "last.last_itime", "last.last_id", "address", "phone", "phone_at", "email", "email_at"))


def payment_envelopes(records: DataFrame) -> DataFrame:
    """``msg_id, key, value``: each valid payment once, from its earliest delivery, keyed by its uid.

    ``value`` holds the payment fields as delivered and nothing else, so a
    consumer that meets a ``msg_id`` again can drop the message.
    """
    valid = classify_payments(records).where(F.col("status") == "valid")
    first = F.min_by("value", F.struct("timestamp", "partition", "offset"))
    doc = F.parse_json("value")
    once = valid.groupBy("msg_id").agg(first.alias("value")).select(
        F.col("msg_id").alias("id"), *[_field(doc, f"$.data.{f}").alias(f) for f in PAYMENT_FIELDS])
    return to_json_envelope(once, PAYMENT_NAME, list(PAYMENT_FIELDS)).select(
        F.col("id").alias("msg_id"), F.col("uid").alias("key"), "value")


def to_keyed_messages(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """``key, value`` message columns: the key as text and the fields as one JSON object."""
    return df.select(F.col(key).cast("string").alias("key"),
                     F.to_json(F.struct(*[F.col(f) for f in fields])).alias("value"))


def to_json_envelope(df: DataFrame, name: str, fields: list[str], out: str = "value") -> DataFrame:
    """Wrap string fields as ``{"msg_name": name, "data": {...}}``."""
    return df.withColumn(out, F.to_json(F.struct(
        F.lit(name).alias("msg_name"),
        F.struct(*[F.col(f).cast("string").alias(f) for f in fields]).alias("data"))))
