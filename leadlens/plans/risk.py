"""No-show risk of booked evaluations, learned from past outcomes with Spark ML.

Every feature is known when the appointment is booked: the lead time and slot
of the appointment, its product, the no-show rates of the tenant and the
evaluator up to the day before the booking, and the customer's history before
the booking moment — earlier appointments and their outcomes, earlier leads
and their origin.  The history comes from one running window per customer
over a time-ordered union of events and booking moments, so no appointment is
ever paired with another.  The rates come from running sums over days.

Evaluations are classified once and features computed once, for training and
scored rows together.  Both are kept in the shared folder, where all later steps
read them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens import config
from leadlens.functions import classify as C
from leadlens.functions.dates import as_date, days_before, ntz_micros
from leadlens.functions.text import strip_unicode
from leadlens.operators.dedupe import once_per_key
from leadlens.sources.store import shared_dir

SCORE_DAYS = 30
# Pseudo-count pulling small groups' no-show rate towards the overall rate.
SMOOTHING = 20.0
ORIGINS = ("organic", "form_parameter_lost", "whatsapp_click_not_forwarded", "no_crm_origin",
           "no_integration")


def _micros(c):
    return ntz_micros(c)


def labelled_evaluations(appointments: DataFrame) -> DataFrame:
    """Evaluations with a known outcome: attended (5) or missed (6, 8)."""
    a = appointments.filter(C.is_evaluation("service_name", "service_budget")
                            & F.col("status_id").isin(5, 6, 8))
    return a.select(
        "appointment_id", "tenant", "customer_id", "start_date", "booked_at",
        F.to_date("start_date").alias("day"),
        strip_unicode("employee_name").alias("employee"),
        C.product_of("service_name").alias("product"),
        F.col("status_id").isin(6, 8).cast("double").alias("label"))


def customer_history(rows: DataFrame, appointments: DataFrame, deals: DataFrame) -> DataFrame:
    """For each row, the customer's appointments and leads before its booking moment."""
    key = ["tenant", "customer_id"]
    # An outcome is known once the appointment was both booked and held, so an
    # appointment never precedes its own booking moment.
    known_at = F.greatest(_micros("start_date"), _micros("booked_at"))
    appt_events = appointments.select(
        *key, known_at.alias("t"), F.lit(0).alias("kind"),
        F.lit(None).cast("long").alias("appointment_id"),
        F.lit(1).alias("is_appt"), C.no_show("status_id").cast("int").alias("missed"),
        C.attended("status_id").cast("int").alias("came"),
        F.lit(0).alias("is_deal"), F.lit(None).cast("string").alias("origin"))
    # Leads without a customer cannot belong to anyone's history.
    d = once_per_key(deals.filter(F.col("customer_id").isNotNull())
                     .select("deal_id", *key, "created_at", "deal_origin_name"), "deal_id")
    deal_events = d.select(
        *key, _micros("created_at").alias("t"), F.lit(0).alias("kind"),
        F.lit(None).cast("long").alias("appointment_id"), F.lit(0).alias("is_appt"),
        F.lit(0).alias("missed"), F.lit(0).alias("came"), F.lit(1).alias("is_deal"),
        C.loss_cause("deal_origin_name").alias("origin"))
    asks = rows.select(
        *key, _micros("booked_at").alias("t"), F.lit(1).alias("kind"), "appointment_id",
        F.lit(0).alias("is_appt"), F.lit(0).alias("missed"), F.lit(0).alias("came"),
        F.lit(0).alias("is_deal"), F.lit(None).cast("string").alias("origin"))
    u = appt_events.unionByName(deal_events).unionByName(asks)
    # Booking moments sort before events at the same instant: only strictly
    # earlier events count.
    # Customers are many and tenants few, so sorting by customer first decides sooner.
    w = (Window.partitionBy("customer_id", "tenant").orderBy(F.col("t").asc(), F.col("kind").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    h = u.select(
        "appointment_id", "kind", "t",
        F.sum("is_appt").over(w).alias("prior_appointments"),
        F.sum("missed").over(w).alias("prior_missed"),
        F.sum("came").over(w).alias("prior_attended"),
        F.sum("is_deal").over(w).alias("prior_leads"),
        F.max(F.when(F.col("is_deal") == 1, F.col("t"))).over(w).alias("last_lead_t"),
        F.last("origin", ignorenulls=True).over(w).alias("last_origin"))
    return h.filter("kind = 1").drop("kind")


def outcome_days(rows: DataFrame, outcomes: DataFrame, keys: list[str]) -> DataFrame:
    """Outcomes (n) and misses (m) by the day (``asked``) from which they are known; days on which ``rows`` were booked have a row, too."""
    known_on = F.greatest(F.to_date("start_date"), F.to_date("booked_at"))
    return (outcomes.select(*keys, known_on.alias("asked"), "label", F.lit(1).alias("one"))
            .unionByName(rows.select(*keys, F.to_date("booked_at").alias("asked"), F.lit(0.0).alias("label"),
                                     F.lit(0).alias("one")))
            .where("asked is not null").groupBy(*keys, "asked").agg(F.sum("label").alias("m"), F.sum("one").alias("n")))


def _before(days: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Running sums of ``outcome_days`` up to the day before, as ``name``_m and ``name``_n."""
    before = Window.partitionBy(*keys).orderBy("asked").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(*keys, "asked", F.sum("m").over(before).alias(f"{name}_m"),
                       F.sum("n").over(before).alias(f"{name}_n"))


def earlier_outcomes(rows: DataFrame, outcomes: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Outcomes (``name``_n) and misses (``name``_m) known before each day (``asked``) on which ``rows`` were booked.

    Outcomes are summed by day first, so the running sum of a large tenant is over its days only.
    """
    return _before(outcome_days(rows, outcomes, keys), keys, name)


def _smoothed(name: str, prior: Column) -> Column:
    """No-show rate of the outcomes of ``name``, near ``prior`` where there are few."""
    m, n = (F.coalesce(f"{name}_{x}", F.lit(0)) for x in "mn")
    return (m + F.lit(SMOOTHING) * prior) / (n + F.lit(SMOOTHING))


def known_rates(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``earlier_outcomes`` of each evaluator, their tenant and all tenants, side by side.

    Evaluations are read once, for the days of each evaluator; the other days are sums of those.
    """
    days = outcome_days(rows, outcomes, ["tenant", "employee"])
    sums = F.sum("m").alias("m"), F.sum("n").alias("n")
    named = F.col("tenant").isNotNull() & F.col("employee").isNotNull()
    each = _before(days, ["tenant", "employee"], "employee")
    each = each.withColumns({c: F.when(named, F.col(c)) for c in ("employee_m", "employee_n")})
    return (each.join(_before(days.groupBy("tenant", "asked").agg(*sums), ["tenant"], "tenant"), ["tenant", "asked"], "left")
            .join(_before(days.groupBy("asked").agg(*sums), [], "overall"), "asked", "left"))


def features(rows: DataFrame, outcomes: DataFrame, appointments: DataFrame, deals: DataFrame) -> DataFrame:
    """Feature columns of ``rows``; ``outcomes`` are all evaluations whose outcome is known by now."""
    h = customer_history(rows, appointments, deals)
    x = rows.join(h, "appointment_id", "left")
    # Rows are many and wide, so they meet all rates in one join.
    rates = known_rates(rows, outcomes).withColumnsRenamed({"tenant": "of_tenant", "employee": "of_employee"})
    x = x.join(rates, (F.to_date("booked_at") == F.col("asked")) & F.col("tenant").eqNullSafe(F.col("of_tenant"))
               & F.col("employee").eqNullSafe(F.col("of_employee")), "left")
    x = x.withColumn("tenant_rate", _smoothed("tenant", _smoothed("overall", F.lit(0.5))))
    x = x.withColumn("employee_rate", _smoothed("employee", F.col("tenant_rate")))
    lead_days = F.greatest((_micros("start_date") - _micros("booked_at")) / 86400e6, F.lit(0.0))
    since_lead = (F.col("t") - F.col("last_lead_t")) / 86400e6
    cols = {
        "log_lead_days": F.log1p(lead_days),
        "same_day": (lead_days < 1).cast("double"),
        "hour": F.hour("start_date").cast("double"),
        "tenant_rate": F.col("tenant_rate"),
        "employee_rate": F.col("employee_rate"),
        "prior_appointments": F.log1p(F.col("prior_appointments")),
        "prior_missed": F.col("prior_missed").cast("double"),
        "prior_attended": F.col("prior_attended").cast("double"),
        "prior_leads": F.log1p(F.col("prior_leads")),
        "log_days_since_lead": F.log1p(F.greatest(F.coalesce(since_lead, F.lit(-1.0)),
                                                  F.lit(0.0))),
        "no_prior_lead": F.col("last_lead_t").isNull().cast("double"),
    }
    for dow in range(1, 8):
        cols[f"dow_{dow}"] = (F.dayofweek("start_date") == dow).cast("double")
    for p in C.NAMED_PRODUCTS:
        cols[f"product_{p}"] = (F.coalesce(F.col("product"), F.lit("")) == p).cast("double")
    for o in ORIGINS:
        cols[f"origin_{o}"] = (F.coalesce(F.col("last_origin"), F.lit("")) == o).cast("double")
    x = x.select("appointment_id", "tenant", "day", "label",
                 *[F.coalesce(v, F.lit(0.0)).cast("double").alias(k) for k, v in cols.items()])
    return x


FEATURES_EXCLUDED = ("appointment_id", "tenant", "day", "label")


def _kept(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder in the shared folder and read back."""
    path = f"{shared_dir(df.sparkSession)}/leadlens-risk/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class RiskResult:
    scores: DataFrame
    model: PipelineModel
    cutoff: str
    auc: float | None
    base_rate: float


def train_and_score(appointments: DataFrame, deals: DataFrame,
                    as_of=config.DEFAULT_AS_OF) -> RiskResult:
    """Train on evaluations before ``D - 30`` and score those in ``[D - 30, D)``."""
    d = as_date(as_of)
    cutoff = days_before(d, SCORE_DAYS)
    # Several steps read the evaluations; their names are classified once.
    rows = _kept(labelled_evaluations(appointments))
    known = _kept(features(rows.filter(F.col("day") < F.lit(d)), rows, appointments, deals))
    train = known.filter(F.col("day") < F.lit(cutoff))
    score = known.filter(F.col("day") >= F.lit(cutoff))

    stats = train.agg(F.avg("label").alias("r")).first()
    overall = float(stats["r"] or 0.0)
    names = [c for c in train.columns if c not in FEATURES_EXCLUDED]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=0.001, elasticNetParam=0.0),
    ])
    model = pipe.fit(train)
    scored = model.transform(score)
    out = scored.select("appointment_id", "tenant", "label", "rawPrediction",
                        vector_to_array("probability")[1].alias("no_show_probability"))
    labels = out.agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n")).first()
    auc = None
    if labels["pos"] and labels["pos"] < labels["n"]:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(out)
    return RiskResult(out.select("appointment_id", "tenant", "no_show_probability"), model,
                      cutoff.isoformat(), auc, overall)


def save_model(spark: SparkSession, result: RiskResult, base: str) -> str:
    """Keep the trained model with its training cutoff and scored-rows AUC."""
    from leadlens.sources import store
    name = store._next_name(spark, base, "none")
    path = f"{base}/{name}"
    result.model.write().save(f"{path}/model")
    meta = {"training_cutoff": result.cutoff, "auc_on_scored_rows": result.auc,
            "training_no_show_rate": result.base_rate}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(
        f"{path}/metadata")
    store._mark_complete(spark, path)
    return path
