"""Passenger survival model definitions: features, input file schema, request fields and class names."""

from __future__ import annotations

from ballast.operators.deliveries import DeliverySchema
from ballast.operators.features import CategoryEncoder, Imputer, Indicator, Recipe, Sum
from ballast.operators.records import Field

KEY = "passenger_id"
LABEL = "survived"
# Registry name of the served model.
MODEL_NAME = "survival_main"
# Display names for class 0 and class 1.
CLASS_NAMES = ("Did not survive", "Survived")

# The nine features in model input order, with the category encodings and imputation values that models rely on.
FEATURE_SPEC = Recipe(
    inputs=(
        Imputer("pclass", 3, "int"),
        CategoryEncoder("sex", {"female": 0, "male": 1}),
        Imputer("age", 28.0),
        Imputer("sibsp", 0, "int"),
        Imputer("parch", 0, "int"),
        Imputer("fare", 14.0),
        CategoryEncoder("embarked", {"S": 0, "C": 1, "Q": 2}),
    ),
    derived=(
        Sum("family_size", ("sibsp", "parch"), constant=1),
        Indicator("is_alone", of="family_size", equals=1),
    ),
    key=KEY,
)
FEATURES = FEATURE_SPEC.features
# Drift detection bins these at the baseline's deciles; other features get one bin per value.
CONTINUOUS_FEATURES = ("age", "fare")

# Columns read from a delivered passenger file.
DELIVERY_SCHEMA = DeliverySchema(
    fields=(
        Field("PassengerId", KEY, "bigint", required=False),
        Field("Survived", LABEL, "int", required=False),
        Field("Pclass", "pclass", "int"),
        Field("Name", "full_name", "string", required=False),
        Field("Sex", "sex", "string"),
        Field("Age", "age", "double"),
        Field("SibSp", "sibsp", "int"),
        Field("Parch", "parch", "int"),
        Field("Fare", "fare", "double"),
        Field("Embarked", "embarked", "string"),
    ),
    key=KEY,
    label=LABEL,
)

# Fields of a scoring request. Features arrive already encoded.
REQUEST_FIELDS = (
    Field("Pclass", "pclass", "int"),
    Field("Sex", "sex", "int"),
    Field("Age", "age", "double"),
    Field("SibSp", "sibsp", "int"),
    Field("Parch", "parch", "int"),
    Field("Fare", "fare", "double"),
    Field("Embarked", "embarked", "int"),
    Field("FamilySize", "family_size", "int"),
    Field("IsAlone", "is_alone", "int"),
)
