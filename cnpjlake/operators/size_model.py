"""Predicting a company's declared size code when it is missing or uninformed.

Features come from the company's current row, its current tax-regime row, and counts over its
establishments and partners, all built with aggregations keyed by company root. The model is a
Spark ML pipeline (indexing, one-hot encoding, multinomial logistic regression), trained with
distributed tree aggregation, so it scales with the number of companies.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnpjlake.functions.keys import COMPANY_KEY
from cnpjlake.operators.companies import current_tax_rows, parsed_capital
from cnpjlake.operators.current import current_rows, null_safe_id

# Declared size codes the model learns and predicts, and the codes that mean "unknown".
SIZE_LABELS = ("1", "3", "5")
UNKNOWN_SIZES = ("0", "00")
CATEGORICAL = ("NATUREZA_JURIDICA", "QUALIFICACAO_RESPONSAVEL", "OPCAO_SIMPLES", "OPCAO_MEI", "head_uf")
NUMERIC = ("log_capital", "has_capital", "n_establishments", "n_municipalities", "n_active",
           "n_partners", "n_company_partners", "n_foreign_partners", "mean_age_band")


def company_features(companies: DataFrame, tax_regime: DataFrame, estab: DataFrame,
                     partners: DataFrame) -> DataFrame:
    """One row per company root: its current declared size and the model's features."""
    current = current_rows(companies, [COMPANY_KEY], ("DATA_CARGA",),
                           ("PORTE_DA_EMPRESA", "NATUREZA_JURIDICA", "QUALIFICACAO_RESPONSAVEL", "CAPITAL_SOCIAL"))
    tax = current_tax_rows(tax_regime).select(COMPANY_KEY, "OPCAO_SIMPLES", "OPCAO_MEI")
    branches = estab.groupBy(COMPANY_KEY).agg(
        F.count_distinct(null_safe_id("CNPJ_ORDEM", "CNPJ_DV")).alias("n_establishments"),
        F.count_distinct("MUNICIPIO").alias("n_municipalities"),
        F.count(F.when(F.col("SITUACAO_CADASTRAL") == "02", True)).alias("n_active"),
        F.max(F.when(F.col("CNPJ_ORDEM") == "0001", F.col("UF"))).alias("head_uf"),
    )
    people = partners.groupBy(COMPANY_KEY).agg(
        F.count("*").alias("n_partners"),
        F.count(F.when(F.col("COD_IDENTIFICADOR_SOCIO") == "1", True)).alias("n_company_partners"),
        F.count(F.when(F.col("COD_IDENTIFICADOR_SOCIO") == "3", True)).alias("n_foreign_partners"),
        F.avg(F.col("FAIXA_ETARIA").try_cast("double")).alias("mean_age_band"),
    )
    amount = parsed_capital(F.col("CAPITAL_SOCIAL")).cast("double")
    joined = (current.join(tax, COMPANY_KEY, "left").join(branches, COMPANY_KEY, "left")
              .join(people, COMPANY_KEY, "left"))
    return joined.select(
        COMPANY_KEY, "PORTE_DA_EMPRESA",
        *[F.when(F.col(c) == "", F.lit("<empty>")).otherwise(F.coalesce(F.col(c), F.lit("<none>"))).alias(c)
          for c in CATEGORICAL],
        F.coalesce(F.log1p(amount), F.lit(0.0)).alias("log_capital"),
        F.when(amount.isNotNull(), 1.0).otherwise(0.0).alias("has_capital"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC[2:]],
    )


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC),
                                outputCol="features")
    label = StringIndexer(inputCol="PORTE_DA_EMPRESA", outputCol="label", stringOrderType="alphabetAsc")
    model = LogisticRegression(family="multinomial", regParam=0.01, elasticNetParam=0.0,
                               maxIter=100, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, label, model])


def labelled(features: DataFrame) -> DataFrame:
    return features.where(F.col("PORTE_DA_EMPRESA").isin(*SIZE_LABELS))


def targets(features: DataFrame) -> DataFrame:
    return features.where(F.col("PORTE_DA_EMPRESA").isNull() | F.col("PORTE_DA_EMPRESA").isin(*UNKNOWN_SIZES))


def train(training: DataFrame) -> PipelineModel:
    return _pipeline().fit(training)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``CNPJ_BASICO, predicted_size`` for each row."""
    labels = model.stages[-2].labels
    mapping = F.create_map(*[x for i, name in enumerate(labels) for x in (F.lit(float(i)), F.lit(name))])
    scored = model.transform(rows.withColumn("PORTE_DA_EMPRESA", F.lit(labels[0])))
    return scored.select(COMPANY_KEY, mapping[F.col("prediction")].alias("predicted_size"))


def holdout_split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows and evaluation rows (roots ending in 0 or 5)."""
    held = F.substring(F.col(COMPANY_KEY), -1, 1).isin("0", "5")
    return rows.where(~held), rows.where(held)


def holdout_accuracy(features: DataFrame) -> tuple[float, float]:
    """Accuracy on held-out labelled companies and the share of their most frequent label."""
    train_rows, test_rows = holdout_split(labelled(features))
    model = train(train_rows)
    scored = predict(model, test_rows).join(test_rows.select(COMPANY_KEY, "PORTE_DA_EMPRESA"), COMPANY_KEY)
    stats = scored.agg(F.avg((F.col("predicted_size") == F.col("PORTE_DA_EMPRESA")).cast("double")).alias("acc"),
                       F.count("*").alias("n")).first()
    top = test_rows.groupBy("PORTE_DA_EMPRESA").count().agg(F.max("count")).first()[0]
    return stats.acc, top / stats.n
