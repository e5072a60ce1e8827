"""Signs of fraud that the validation rules cannot see, because they look at one referral at a time.

``referral_fraud_signals`` compares every referral with all others: payments,
referees and phones that several referrals share, referees who are members
already, and members who refer themselves. ``referral_bursts`` finds referrers
who refer several people in quick succession.

Ids and phones are compared as exact text. Blank ones and the word ``null``
name nobody and never match; this also keeps the hottest values of the exports
out of every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clubflow.functions import parsing as P
from clubflow.operators.lookup import reshuffled
from clubflow.plans.cleaning import clean_table
from clubflow.plans.sql_equivalents import CLEAN_USER_REFERRALS_SQL
from clubflow.session import prepare_session
from clubflow.sources.raw import read_raw


def _looked_up(refs: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Referrals with the row of ``table``, whose ``of`` equals ``key``; hot keys stay splittable."""
    return refs.join(table, reshuffled(F.col(key), F.col("of")), "left").drop("of")


def _shared_by(refs: DataFrame, key: str, members: DataFrame, n_referrers: str, is_member: str) -> DataFrame:
    """Per value of ``key``: its distinct referrers, and whether ``members`` holds the value."""
    referrers = refs.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("of")).agg(
        F.count_distinct("referrer").alias(n_referrers)
    )
    held = members.select(F.col(key).alias("member_of")).where("member_of IS NOT NULL").distinct()
    return referrers.join(held, F.col("of") == F.col("member_of"), "left").select(
        "of", n_referrers, F.col("member_of").isNotNull().alias(is_member)
    )


def fraud_signals_of(referrals: DataFrame, members: DataFrame) -> DataFrame:
    """One row per raw referral with its signs of fraud; ``members`` are all raw member versions."""
    refs = referrals.select(
        "referral_id",
        P.empty_to_null("referrer_id").alias("referrer_id"),
        P.present("referrer_id").alias("referrer"),
        P.present("transaction_id").alias("payment"),
        P.present("referee_id").alias("referee"),
        P.present("referee_phone").alias("phone"),
    )
    known = members.select(P.present("user_id").alias("referee"), P.present("phone_number").alias("phone"))
    payments = (
        refs.where("payment IS NOT NULL").groupBy(F.col("payment").alias("of")).agg(F.count("*").alias("payment_referrals"))
    )
    own_phones = known.select(F.col("referee").alias("owner"), F.col("phone").alias("own_phone")).dropna().distinct()
    df = _looked_up(refs, payments, "payment")
    df = _looked_up(df, _shared_by(refs, "referee", known, "referee_referrers", "is_member_id"), "referee")
    df = _looked_up(df, _shared_by(refs, "phone", known, "phone_referrers", "is_member_phone"), "phone")
    df = df.join(own_phones, (F.col("referrer") == F.col("owner")) & reshuffled(F.col("phone"), F.col("own_phone")), "left")

    def count(name: str) -> F.Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    def flag(*signs: F.Column) -> F.Column:
        return F.greatest(*[F.coalesce(s, F.lit(False)) for s in signs])

    return df.select(
        "referral_id",
        "referrer_id",
        count("payment_referrals"),
        count("referee_referrers"),
        count("phone_referrers"),
        flag(F.col("is_member_id"), F.col("is_member_phone")).alias("is_referee_member"),
        flag(F.col("referee") == F.col("referrer"), F.col("own_phone").isNotNull()).alias("is_self_referral"),
    )


def referral_fraud_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every referral: how many share its payment, who else referred its referee or phone, and self-referrals."""
    prepare_session(spark)
    return fraud_signals_of(read_raw(spark, data_dir, "user_referrals"), read_raw(spark, data_dir, "user_logs"))


def bursts_of(referrals: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Bursts of typed ``referrals``: two or more by one referrer, each less than the gap after the one before.

    Time is cut into slices as long as the gap. What a referrer does within one
    slice always belongs together, so only slices are put in order: as many as
    the data's time span holds, however many referrals a very busy referrer has.
    """
    slice_of = F.expr(f"unix_micros(referral_at) DIV {gap_seconds * 1_000_000}").alias("slice")
    rows = referrals.select(
        P.present("referrer_id").alias("referrer_id"), P.present("referee_id").alias("referee"), "referral_at", slice_of
    ).where("referrer_id IS NOT NULL AND referral_at IS NOT NULL")
    first, last = F.min("first").alias("first"), F.max("last").alias("last")
    people = rows.groupBy("referrer_id", "slice", "referee").agg(
        F.min("referral_at").alias("first"), F.max("referral_at").alias("last"), F.count("*").alias("n")
    )
    order = Window.partitionBy("referrer_id").orderBy("slice")
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    starts = F.when(F.col("first") < F.lag("last").over(order) + gap, None).otherwise(F.col("first"))
    slices = (
        people.groupBy("referrer_id", "slice")
        .agg(first, last)
        .select("referrer_id", "slice", starts.alias("start"))
        .select(
            F.col("referrer_id").alias("of"),
            F.col("slice").alias("of_slice"),
            F.last("start", ignorenulls=True).over(Window.partitionBy("referrer_id").orderBy("slice")).alias("burst_start"),
        )
    )
    return (
        people.join(slices, reshuffled(F.col("referrer_id"), F.col("of")) & (F.col("slice") == F.col("of_slice")))
        .groupBy("referrer_id", "burst_start")
        .agg(F.max("last").alias("burst_end"), F.sum("n").alias("referrals"), F.count_distinct("referee").alias("referees"))
        .where("referrals > 1")
    )


def referral_bursts(spark: SparkSession, data_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Referrers who refer several people in quick succession, one row per burst."""
    prepare_session(spark)
    return bursts_of(clean_table(read_raw(spark, data_dir, "user_referrals"), "user_referrals"), gap_seconds)


def _present_sql(name: str) -> str:
    return rf"CASE WHEN lower(regexp_replace({name}, '^\s+|\s+$', '', 'g')) NOT IN ('', 'null') THEN {name} END"


_REFERRALS_SQL = f"""
SELECT referral_id, nullif(referrer_id, '') AS referrer_id, {_present_sql('referrer_id')} AS referrer,
       {_present_sql('transaction_id')} AS payment, {_present_sql('referee_id')} AS referee,
       {_present_sql('referee_phone')} AS phone
FROM user_referrals
"""

REFERRAL_FRAUD_SIGNALS_SQL = f"""
WITH r AS ({_REFERRALS_SQL}),
     m AS (SELECT {_present_sql('user_id')} AS id, {_present_sql('phone_number')} AS phone FROM user_logs),
     payments AS (SELECT payment, count(*) AS n FROM r GROUP BY payment),
     referees AS (SELECT referee, count(DISTINCT referrer) AS n FROM r GROUP BY referee),
     phones AS (SELECT phone, count(DISTINCT referrer) AS n FROM r GROUP BY phone)
SELECT referral_id, referrer_id, coalesce(p.n, 0) AS payment_referrals, coalesce(e.n, 0) AS referee_referrers,
       coalesce(h.n, 0) AS phone_referrers,
       coalesce(r.referee IN (SELECT id FROM m WHERE id IS NOT NULL), FALSE)
         OR coalesce(r.phone IN (SELECT phone FROM m WHERE phone IS NOT NULL), FALSE) AS is_referee_member,
       coalesce(r.referee = r.referrer, FALSE)
         OR coalesce(r.referrer || '/' || r.phone IN (SELECT id || '/' || phone FROM m WHERE id || phone IS NOT NULL), FALSE)
         AS is_self_referral
FROM r LEFT JOIN payments p USING (payment) LEFT JOIN referees e USING (referee) LEFT JOIN phones h USING (phone)
"""

REFERRAL_BURSTS_SQL = f"""
WITH r AS (SELECT {_present_sql('referrer_id')} AS referrer_id, referral_at, {_present_sql('referee_id')} AS referee
           FROM ({CLEAN_USER_REFERRALS_SQL}) c),
     starts AS (SELECT *, coalesce(referral_at < lag(referral_at) OVER w + INTERVAL 1 HOUR, FALSE) AS goes_on
                FROM r WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL
                WINDOW w AS (PARTITION BY referrer_id ORDER BY referral_at)),
     bursts AS (SELECT *, count_if(NOT goes_on) OVER (PARTITION BY referrer_id ORDER BY referral_at, goes_on
                                                      ROWS UNBOUNDED PRECEDING) AS burst FROM starts)
SELECT referrer_id, min(referral_at) AS burst_start, max(referral_at) AS burst_end, count(*) AS referrals,
       count(DISTINCT referee) AS referees
FROM bursts GROUP BY referrer_id, burst HAVING count(*) > 1
"""
