"""Labels as published by the statistical office, and the report's default scope."""

# The report's default territory, island, province and year.
REGION = "Canarias"
ISLAND = "Gran Canaria"
PROVINCE = "35"
REPORT_YEAR = 2023

# The five income types that make up a territory's income, mapped to their column names in wide format.
INCOME_COLUMNS = {
    "Otras prestaciones": "otras_prestaciones",
    "Otros ingresos": "otros_ingresos",
    "Pensiones": "pensiones",
    "Prestaciones por desempleo": "desempleo",
    "Sueldos y salarios": "sueldos",
}
INCOME_TYPES = tuple(INCOME_COLUMNS)
PENSIONS = "Pensiones"

# The census label for subtotal rows, and the level labels excluded from student counts.
SUBTOTAL_LABEL = "Total"
NON_STUDY_LEVELS = (SUBTOTAL_LABEL, "No cursa estudios")

# Short names for study levels whose census labels are too long for a chart legend.
SHORT_LEVEL_NAMES = {
    "Cursa estudios pero no hay información sobre los mismos": "Sin información",
    "Primera etapa de Educación Secundaria y similar": "Secundaria (primera etapa)",
    "Segunda etapa de Educación Secundaria, con orientación profesional (con y sin continuidad en la educación superior); Educación postsecundaria no superior": (
        "Secundaria (segunda etapa con orient. prof.)"
    ),
    "Segunda etapa de educación secundaria, con orientación general": (
        "Secundaria (segunda etapa con orient. gen.)"
    ),
}

# Placeholder chart category for rows with a null label.
MISSING_LABEL = "nan"
