"""Late-departure risk: a logistic model over carrier, route, hour and weekday.

Categorical values are hashed into a fixed-width sparse vector
(``FeatureHasher``), so no vocabulary is gathered on the driver however many
routes exist; the logistic regression aggregates its gradients across
executors. Training uses flights with a departure on-time verdict; every
scheduled flight is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["icao_empresa", "rota_icao", "hora_txt", "dia_semana", "escopo_voo"]
LABEL = "atrasado"


def risk_features(wide: DataFrame) -> DataFrame:
    """Scheduled flights with the model's inputs and the late label (NULL
    when the departure could not be judged)."""
    rows = wide.filter(F.col("partida_prevista").isNotNull())
    return rows.select(
        "icao_empresa",
        "numero_voo",
        "icao_origem",
        "icao_destino",
        "rota_icao",
        "partida_prevista",
        "hora_partida_prevista",
        "dia_semana",
        "escopo_voo",
        F.col("hora_partida_prevista").cast("string").alias("hora_txt"),
        F.when(F.col("partida_pontual").isNotNull(), (~F.col("partida_pontual")).cast("double")).alias(LABEL),
    )


def fit_delay_risk(features: DataFrame, num_features: int = 1 << 18, reg: float = 0.3, max_iter: int = 20) -> PipelineModel:
    """Fit the hashed-feature logistic model on flights with a verdict."""
    train = features.filter(F.col(LABEL).isNotNull()).fillna("", subset=FEATURES)
    pipeline = Pipeline(
        stages=[
            FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=num_features),
            LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=reg, elasticNetParam=0.0, maxIter=max_iter),
        ]
    )
    return pipeline.fit(train)


def score_delay_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every flight with its probability of a late departure."""
    scored = model.transform(features.fillna("", subset=FEATURES))
    return scored.select(
        "icao_empresa",
        "numero_voo",
        "icao_origem",
        "icao_destino",
        "partida_prevista",
        "hora_partida_prevista",
        "dia_semana",
        F.col(LABEL).cast("boolean").alias(LABEL),
        vector_to_array("probability")[1].alias("risco_atraso"),
    )
