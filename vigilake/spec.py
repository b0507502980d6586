"""Fixed domain of the lake: diseases, period, column roles and geography."""

from __future__ import annotations

# The 11 monitored diseases, in their canonical order.
DISEASES = (
    "botulismo",
    "chagas",
    "colera",
    "dengue_antigo",
    "dengue",
    "esquistossomose",
    "febre_tifoide",
    "hepatites",
    "malaria",
    "toxo_congenita",
    "toxo_gestacional",
)

# Inclusive year bounds, compared as text (byte order) as the source extracts do.
FIRST_YEAR = "2007"
LAST_YEAR = "2025"

# Value of tipo_municipio that marks counts by municipality of residence.
RESIDENCE = "residencia"

GRAINS = ("anual", "mensal")

# Source tables as delivered by the extract jobs.
MONTHLY_SOURCE = "notif_mensal"
ANNUAL_FULL_SOURCE = "notif_anual_completo"
ANNUAL_BASIC_SOURCE = "notif_anual_basico"
ANNUAL_SOURCES = (ANNUAL_FULL_SOURCE, ANNUAL_BASIC_SOURCE)
DIMENSION_SOURCE = "municipio"
BATCH_SOURCE = "lote_carga"
DECLARED_SOURCE = "lote_declarado"

# Which annual source carries each disease (the full breakdown or the short schema).
ANNUAL_SOURCE_OF = {
    "chagas": ANNUAL_FULL_SOURCE,
    "dengue_antigo": ANNUAL_FULL_SOURCE,
    "dengue": ANNUAL_FULL_SOURCE,
    "esquistossomose": ANNUAL_FULL_SOURCE,
    "hepatites": ANNUAL_FULL_SOURCE,
    "malaria": ANNUAL_FULL_SOURCE,
    "botulismo": ANNUAL_BASIC_SOURCE,
    "colera": ANNUAL_BASIC_SOURCE,
    "febre_tifoide": ANNUAL_BASIC_SOURCE,
    "toxo_congenita": ANNUAL_BASIC_SOURCE,
    "toxo_gestacional": ANNUAL_BASIC_SOURCE,
}

# Diseases that the source database also keeps in tables of their own, one per grain.
SINGLE_SOURCE_DISEASES = ("colera", "dengue", "malaria", "toxo_congenita")
POPULATION_SOURCE = "populacao"

DISEASE_COL = "doenca"
CODE = "codigo_municipio"
NAME = "nome_municipio"
YEAR = "ano"
MONTH = "mes"
KIND = "tipo_municipio"
BATCH = "id_lote"

# Text key columns of each grain; every other column except the disease tag is a measure.
KEYS = {
    "anual": (CODE, YEAR, KIND),
    "mensal": (CODE, YEAR, MONTH, KIND),
}
CASES = {"anual": "casos_ano", "mensal": "casos_mes"}

# The 23 breakdown measures of annual silver: (source column, silver column), in silver order.
BREAKDOWN_MEASURES = (
    ("faixa_etaria_1_ano", "faixa_etaria_menor_1"),
    ("faixa_etaria_1_4", "faixa_etaria_1_4"),
    ("faixa_etaria_5_9", "faixa_etaria_5_9"),
    ("faixa_etaria_10_14", "faixa_etaria_10_14"),
    ("faixa_etaria_15_19", "faixa_etaria_15_19"),
    ("faixa_etaria_20_39", "faixa_etaria_20_39"),
    ("faixa_etaria_40_59", "faixa_etaria_40_59"),
    ("faixa_etaria_60_64", "faixa_etaria_60_64"),
    ("faixa_etaria_65_69", "faixa_etaria_65_69"),
    ("faixa_etaria_70_79", "faixa_etaria_70_79"),
    ("sexo_masculino", "sexo_masculino"),
    ("sexo_feminino", "sexo_feminino"),
    ("raca_branca", "raca_branca"),
    ("raca_preta", "raca_preta"),
    ("raca_parda", "raca_parda"),
    ("raca_amarela", "raca_amarela"),
    ("raca_indigena", "raca_indigena"),
    ("evolucao_cura", "evolucao_cura"),
    ("evolucao_obito_pelo_agravo_notificado", "evolucao_obito_agravo"),
    ("evolucao_obito_por_outra_causa", "evolucao_obito_outra"),
    ("evolucao_obito_em_investigacao", "evolucao_obito_investigacao"),
    ("zona_urbana", "zona_urbana"),
    ("zona_rural", "zona_rural"),
)
SILVER_MEASURES = tuple(dst for _, dst in BREAKDOWN_MEASURES)
AGE_BANDS = SILVER_MEASURES[:10]
SEX_COLUMNS = ("sexo_masculino", "sexo_feminino")
RACE_COLUMNS = SILVER_MEASURES[12:17]

SILVER_ANNUAL_COLUMNS = (CODE, NAME, YEAR, KIND, "casos_ano") + SILVER_MEASURES + (DISEASE_COL,)
SILVER_MONTHLY_COLUMNS = (CODE, NAME, YEAR, MONTH, KIND, "casos_mes", DISEASE_COL)

# Declared widths of the text keys in monthly silver and in gold.
CODE_WIDTH = 10
YEAR_WIDTH = 4
MONTH_WIDTH = 2

# State code (first two digits of a municipality code) -> (UF, region), the 27 states.
STATES = (
    ("11", "RO", "Norte"),
    ("12", "AC", "Norte"),
    ("13", "AM", "Norte"),
    ("14", "RR", "Norte"),
    ("15", "PA", "Norte"),
    ("16", "AP", "Norte"),
    ("17", "TO", "Norte"),
    ("21", "MA", "Nordeste"),
    ("22", "PI", "Nordeste"),
    ("23", "CE", "Nordeste"),
    ("24", "RN", "Nordeste"),
    ("25", "PB", "Nordeste"),
    ("26", "PE", "Nordeste"),
    ("27", "AL", "Nordeste"),
    ("28", "SE", "Nordeste"),
    ("29", "BA", "Nordeste"),
    ("31", "MG", "Sudeste"),
    ("32", "ES", "Sudeste"),
    ("33", "RJ", "Sudeste"),
    ("35", "SP", "Sudeste"),
    ("41", "PR", "Sul"),
    ("42", "SC", "Sul"),
    ("43", "RS", "Sul"),
    ("50", "MS", "Centro-Oeste"),
    ("51", "MT", "Centro-Oeste"),
    ("52", "GO", "Centro-Oeste"),
    ("53", "DF", "Centro-Oeste"),
)
REGIONS = ("Norte", "Nordeste", "Sudeste", "Sul", "Centro-Oeste")


def bronze_table_name(disease: str, grain: str) -> str:
    """Name of a disease's fact table in the bronze layer, e.g. ``dengue_mensal``."""
    return f"{disease}_{grain}"


BRONZE_DIMENSION_TABLE = "municipio"
GOLD_TABLES = ("kpi_total_por_doenca", "casos_por_municipio_ano", "casos_mensais", "casos_por_municipio")
