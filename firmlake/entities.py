"""Entity definitions for the registry's two record types: companies and partners."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake import schemas
from firmlake.functions import cleaning


@dataclass(frozen=True, eq=False)
class Entity:
    """Table names, schemas, cleaning rules and primary key for one record type.

    ``tie_breakers`` lists all non-key columns. They break ties between equally recent rows, so
    results do not depend on row order.
    """

    kind: str
    file_suffix: str
    fields: StructType
    name_column: str
    cleaners: Mapping[str, Callable[[Column], Column]]
    key: tuple[str, ...]
    tie_breakers: tuple[str, ...]

    @property
    def bronze_name(self) -> str:
        return f"bronze_{self.kind}"

    @property
    def silver_name(self) -> str:
        return f"silver_{self.kind}"

    @property
    def file_schema(self) -> StructType:
        return schemas.to_string_schema(self.fields)

    @property
    def bronze_schema(self) -> StructType:
        return StructType([*self.file_schema, *schemas.LOAD_METADATA, *schemas.SHARD])

    @property
    def silver_schema(self) -> StructType:
        return StructType([*self.fields, *schemas.LOAD_METADATA])

    @property
    def recency(self) -> tuple[str, ...]:
        """Ordering columns for finding the latest row per key; the latest row sorts highest."""
        return ("ano_mes", "data_carga", *self.tie_breakers)

    @cached_property
    def cleaned_columns(self) -> dict[str, Column]:
        """Cleaning expressions by column name. Cached because building them takes many JVM calls."""
        return {name: cleaner(F.col(name)) for name, cleaner in self.cleaners.items()}

    def has_null_key(self) -> Column:
        return F.expr(" OR ".join(f"{name} IS NULL" for name in self.key))

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Clean and cast the entity's columns; all other columns pass through unchanged."""
        return raw_df.withColumns(self.cleaned_columns)


COMPANIES = Entity(
    kind="empresas",
    file_suffix="EMPRECSV",
    fields=schemas.COMPANY,
    name_column="razao_social",
    cleaners={
        "cnpj": cleaning.trimmed_or_null,
        "razao_social": cleaning.upper_single_spaced,
        "natureza_juridica": cleaning.embedded_integer,
        "qualificacao_responsavel": cleaning.embedded_integer,
        "capital_social": cleaning.decimal_comma_number,
        "cod_porte": cleaning.trimmed_or_null,
    },
    key=("cnpj",),
    tie_breakers=(
        "cod_porte",
        "capital_social",
        "qualificacao_responsavel",
        "natureza_juridica",
        "razao_social",
    ),
)

PARTNERS = Entity(
    kind="socios",
    file_suffix="SOCIOCSV",
    fields=schemas.PARTNER,
    name_column="nome_socio",
    cleaners={
        "cnpj": cleaning.trimmed_or_null,
        "tipo_socio": cleaning.plain_integer,
        "nome_socio": cleaning.upper_single_spaced,
        "documento_socio": cleaning.digits_and_mask,
    },
    key=("cnpj", "documento_socio", "tipo_socio"),
    tie_breakers=("codigo_qualificacao_socio", "nome_socio"),
)

ENTITIES = (COMPANIES, PARTNERS)
