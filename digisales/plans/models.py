"""Learned scores and segments over digital sales, trained with Spark ML.

* Upsell propensity: will the owner of a digital sale buy a non-digital plan
  within 180 days?  Trained on one period of sales, scoring a later one.
* Cancellation risk: will a digital sale end cancelled or not taken up?
* Buyer segments: k-means clusters of digital buyers for campaign targeting.

Features use only what is known when the sale is issued: the owner's profile
(gender, age, tenure, how many policies they held before and how long since the
last one), the plan, channel, payment mode and annual premium, and the
servicing agent (house agent or not, location prefix).
Training and scoring run as distributed Spark ML pipelines; nothing is
collected to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from digisales.functions.calendar import issue_date
from digisales.functions.premium import annual_premium_exact
from digisales.operators.agents import agent_location
from digisales.operators.policies import not_cancelled, other_plans, owner_links
from digisales.operators.upsell import forward_window_matches
from digisales.rules import BANCA_24, DIGITAL_PLANS, EXCLUDED_STATUSES, HELD_STATUSES
from digisales.session import written
from digisales.sources.tables import Inputs

HOUSE_AGENTS = ("DG000001", "TS000001")

TRAIN_FROM = _dt.date(2024, 1, 1)
TRAIN_TO = _dt.date(2025, 6, 30)

CATEGORICAL = ("plan_code_base", "dist_chnl_cd", "pmt_mode", "sex_code", "agent_kind")
NUMERIC = ("cur_age", "tenure", "prior_policies", "days_since_prior", "annual_premium", "issue_month")

# Follow-on purchases depend on the buyer more than on the product: the upsell
# model uses the buyer's profile and purchase history, the premium and the kind
# of agent, and a forest, which held up better than boosting on few positives.
UPSELL_CATEGORICAL = ("sex_code", "agent_kind")
UPSELL_NUMERIC = ("cur_age", "tenure", "prior_policies", "days_since_prior", "annual_premium")

SEGMENT_FEATURES = ("cur_age", "tenure", "held_ape", "purchases", "digital_share", "agency_share", "banca_share")


def _between(col: str, lo: _dt.date, hi: _dt.date):
    return (F.col(col) >= F.lit(lo)) & (F.col(col) <= F.lit(hi))


def _one_owner(pol: DataFrame, links: DataFrame) -> DataFrame:
    """Each policy with one owner (the smallest cli_num among its owner links)."""
    owner = links.groupBy("pol_num").agg(F.min("cli_num").alias("cli_num"))
    return pol.join(owner, "pol_num", "left")


def prior_holdings(t: Inputs, active_only: bool) -> DataFrame:
    """Per (owner, date): policies issued strictly earlier and days since the last one.

    A running count over each owner's distinct issue dates (at most one row per
    owner and calendar day, whatever the owner's size).
    """
    links = owner_links(t.policy_links, active_only).select("pol_num", "cli_num").distinct()
    pol = t.policies.select("pol_num", issue_date(F.col("pol_iss_dt")).alias("issue_date"))
    per_day = links.join(pol, "pol_num").where(F.col("issue_date").isNotNull()).groupBy(
        "cli_num", "issue_date"
    ).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("cli_num").orderBy("issue_date")
    return per_day.select(
        "cli_num",
        "issue_date",
        (F.sum("_n").over(w) - F.col("_n")).alias("prior_policies"),
        F.datediff("issue_date", F.lag("issue_date").over(w)).alias("days_since_prior"),
    )


def sale_features(t: Inputs, sales: DataFrame, active_only: bool) -> DataFrame:
    """Known-at-issue features of each sale (one row per pol_num)."""
    links = owner_links(t.policy_links, active_only)
    df = _one_owner(sales, links)
    df = df.withColumn("issue_date", issue_date(F.col("pol_iss_dt")))
    cus = t.customers.select(
        "cli_num", "sex_code", "cur_age", (F.col("cur_age") - F.col("frst_iss_age")).alias("tenure")
    )
    df = df.join(cus, "cli_num", "left").join(
        prior_holdings(t, active_only), ["cli_num", "issue_date"], "left"
    )
    df = agent_location(df, t.agents, agent_col="agt_code", out_col="_agent_loc")
    kind = (
        F.when(F.col("agt_code").isin(*HOUSE_AGENTS), F.col("agt_code"))
        .when(F.col("_agent_loc").isNull(), F.lit("unlocated"))
        .otherwise(F.upper(F.substring("_agent_loc", 1, 3)))
    )
    return df.select(
        "pol_num",
        "issue_date",
        *[F.coalesce(F.col(c), F.lit("NULL")).alias(c) for c in ("plan_code_base", "dist_chnl_cd", "pmt_mode", "sex_code")],
        F.coalesce(kind, F.lit("NULL")).alias("agent_kind"),
        F.col("cur_age").cast("double").alias("cur_age"),
        F.col("tenure").cast("double").alias("tenure"),
        F.coalesce(F.col("prior_policies"), F.lit(0)).cast("double").alias("prior_policies"),
        F.coalesce(F.col("days_since_prior"), F.lit(9999)).cast("double").alias("days_since_prior"),
        annual_premium_exact(F.col("mode_prem"), F.col("pmt_mode")).cast("double").alias("annual_premium"),
        F.month("issue_date").cast("double").alias("issue_month"),
    ).dropDuplicates(["pol_num"])


def _classifier(
    categorical=CATEGORICAL, numeric=NUMERIC, model: str = "gbt", seed: int = 7
) -> Pipeline:
    """One-hot categories, median-imputed numbers, then boosted trees or a forest."""
    indexer = StringIndexer(
        inputCols=list(categorical), outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in categorical],
        outputCols=[f"{c}_oh" for c in categorical],
        handleInvalid="keep",
    )
    imputer = Imputer(inputCols=list(numeric), outputCols=[f"{c}_f" for c in numeric], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in categorical] + [f"{c}_f" for c in numeric],
        outputCol="features",
        handleInvalid="keep",
    )
    if model == "forest":
        learner = RandomForestClassifier(
            labelCol="label", featuresCol="features", numTrees=100, maxDepth=5, seed=seed
        )
    else:
        learner = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed)
    return Pipeline(stages=[indexer, encoder, imputer, assembler, learner])


def _score(model, rows: DataFrame) -> DataFrame:
    """pol_num and the probability of label 1 (0 when training saw only label 0)."""
    scored = model.transform(rows)
    positive = F.try_element_at(vector_to_array(F.col("probability")), F.lit(2))
    return scored.select("pol_num", F.coalesce(positive, F.lit(0.0)).cast("double").alias("score"))


def upsell_labels(t: Inputs) -> DataFrame:
    """Digital sales with label 1 when an owner bought another plan 1-180 days later.

    A sale without an active owner has label 0.
    """
    pol = not_cancelled(t.policies)
    sales = pol.where(F.col("plan_code_base").isin(*DIGITAL_PLANS))
    links = owner_links(t.policy_links, active_only=True)
    owned_sales = sales.select("pol_num", issue_date(F.col("pol_iss_dt")).alias("issue_date")).join(
        links, "pol_num"
    )
    cands = other_plans(pol).where(F.col("plan_code_base").isNotNull()).select(
        "pol_num", issue_date(F.col("pol_iss_dt")).alias("_c_date")
    ).join(links.withColumnRenamed("cli_num", "_c_cli"), "pol_num").drop("pol_num")
    anchors = owned_sales.select(F.col("cli_num").alias("_c_cli"), "issue_date").distinct()
    hits = forward_window_matches(
        anchors, cands, key="_c_cli", anchor_date="issue_date", candidate_date="_c_date"
    ).select(F.col("_c_cli").alias("cli_num"), F.col("_w_anchor").alias("issue_date")).distinct()
    labelled = owned_sales.join(hits.withColumn("_hit", F.lit(1)), ["cli_num", "issue_date"], "left")
    per_sale = labelled.groupBy("pol_num").agg(
        F.max(F.coalesce(F.col("_hit"), F.lit(0))).cast("double").alias("label")
    )
    return sales.join(per_sale, "pol_num", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def upsell_propensity_scores(
    t: Inputs,
    score_from: _dt.date = _dt.date(2025, 7, 1),
    score_to: _dt.date = _dt.date(2025, 12, 31),
) -> DataFrame:
    """Score digital sales issued in the scoring period by their chance of a follow-on."""
    labelled = upsell_labels(t)
    feats = sale_features(t, labelled.drop("label"), active_only=True).join(
        labelled.select("pol_num", "label"), "pol_num"
    )
    feats = written(feats, "sale-features")
    train = feats.where(_between("issue_date", TRAIN_FROM, TRAIN_TO))
    model = _classifier(UPSELL_CATEGORICAL, UPSELL_NUMERIC, model="forest", seed=3).fit(train)
    return _score(model, feats.where(_between("issue_date", score_from, score_to)))


def cancellation_risk_scores(
    t: Inputs,
    score_from: _dt.date = _dt.date(2025, 7, 1),
    score_to: _dt.date = _dt.date(2026, 6, 30),
) -> DataFrame:
    """Score digital sales issued in the scoring period by their chance of cancellation."""
    sales = t.policies.where(
        F.col("plan_code_base").isin(*DIGITAL_PLANS) & F.col("pol_stat_cd").isNotNull()
    )
    label = F.col("pol_stat_cd").isin(*EXCLUDED_STATUSES).cast("double").alias("label")
    labels = sales.select("pol_num", label)
    feats = sale_features(t, sales, active_only=False).join(labels, "pol_num")
    feats = written(feats, "sale-features")
    train = feats.where(_between("issue_date", TRAIN_FROM, TRAIN_TO))
    model = _classifier().fit(train)
    return _score(model, feats.where(_between("issue_date", score_from, score_to)))


def buyer_profiles(t: Inputs) -> DataFrame:
    """Digital buyers with age, tenure, held premium, purchases and channel mix."""
    links = owner_links(t.policy_links, active_only=True).select("pol_num", "cli_num").distinct()
    pol = not_cancelled(t.policies).select("pol_num", "plan_code_base", "dist_chnl_cd")
    owned = links.join(pol, "pol_num")
    is_digital = F.col("plan_code_base").isin(*DIGITAL_PLANS)
    agency = F.col("dist_chnl_cd").isin("01", "02", "08", "50", "*")
    banca = F.col("dist_chnl_cd").isin(*BANCA_24)
    per_owner = owned.groupBy("cli_num").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.avg(is_digital.cast("double")).alias("digital_share"),
        F.avg(agency.cast("double")).alias("agency_share"),
        F.avg(F.coalesce(banca, F.lit(False)).cast("double")).alias("banca_share"),
        F.max(is_digital.cast("int")).alias("_has_digital"),
    ).where(F.col("_has_digital") == 1)
    held = t.policy_mart.where(F.col("pol_stat_cd").isin(*HELD_STATUSES)).groupBy(
        F.col("po_num").alias("cli_num")
    ).agg(F.sum("tot_ape").cast("double").alias("held_ape"))
    cus = t.customers.select(
        "cli_num",
        F.col("cur_age").cast("double").alias("cur_age"),
        (F.col("cur_age") - F.col("frst_iss_age")).cast("double").alias("tenure"),
    )
    return (
        per_owner.join(cus, "cli_num", "inner")
        .join(held, "cli_num", "left")
        .select(
            "cli_num",
            "cur_age",
            "tenure",
            F.coalesce(F.col("held_ape"), F.lit(0.0)).alias("held_ape"),
            F.col("purchases").cast("double").alias("purchases"),
            "digital_share",
            "agency_share",
            "banca_share",
        )
    )


def buyer_segments(t: Inputs, k: int = 6, seed: int = 11) -> DataFrame:
    """cli_num, segment and the features it was clustered on (standardised k-means)."""
    profiles = buyer_profiles(t)
    held_log = profiles.withColumn("held_ape_log", F.log1p(F.greatest(F.col("held_ape"), F.lit(0.0))))
    held_log = written(held_log, "buyer-profiles")
    feats = [c if c != "held_ape" else "held_ape_log" for c in SEGMENT_FEATURES]
    imputer = Imputer(inputCols=feats, outputCols=[f"{c}_f" for c in feats], strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in feats], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[imputer, assembler, scaler, kmeans]).fit(held_log)
    return model.transform(held_log).select(
        "cli_num", F.col("segment").cast("int").alias("segment"), *SEGMENT_FEATURES
    )
