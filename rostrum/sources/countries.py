"""The built-in country catalog, used when a corpus is created without one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rostrum.operators.catalog import Catalog

# Country files in the distributed dataset: file name, language, alpha-3 code, alpha-2 code and country name.
# Duplicate rows and the misspelling "Portugese" are preserved from that dataset.
COUNTRY_FILES = """\
argentina,Spanish,ARG,AR,Argentina
australia,English,AUS,AU,Australia
austria,German,AUT,AT,Austria
azerbaijan,English,AZE,AZ,Azerbaijan
azerbaijan,English,AZE,AZ,Azerbaijan
bolivia,Spanish,BOL,BO,Bolivia
brazil,Portugese,BRA,BR,Brazil
canada,English,CAN,CA,Canada
chile,Spanish,CHL,CL,Chile
colombia,Spanish,COL,CO,Colombia
costa_rica,Spanish,CRI,CR,Costa Rica
czechia,Czech,CZE,CZ,Czechia
denmark,Danish,DNK,DK,Denmark
dominican_republic,Spanish,DOM,DO,Dominican Republic
ecuador,Spanish,ECU,EC,Ecuador
france,French,FRA,FR,France
georgia,Georgian,GEO,GE,Georgia
germany,German,DEU,DE,Germany
greece,Greek,GRC,GR,Greece
hong_kong,Chinese,HKG,HK,Hong Kong
hungary,Hungarian,HUN,HU,Hungary
iceland,Icelandic,ISL,IS,Iceland
india,English,IND,IN,India
india,Hindi,IND,IN,India
indonesia,Indonesian,IDN,ID,Indonesia
israel,Hebrew,ISR,IL,Israel
italy,Italian,ITA,IT,Italy
jamaica,English,JAM,JM,Jamaica
japan,Japanese,JPN,JP,Japan
mexico,Spanish,MEX,MX,Mexico
new_zealand,English,NZL,NZ,New Zealand
nigeria,English,NGA,NG,Nigeria
norway,Norwegian,NOR,NO,Norway
philippines,Filipino,PHL,PH,Philippines
poland,Polish,POL,PL,Poland
portugal,Portugese,PRT,PT,Portugal
russia,English,RUS,RU,Russia
russia,English,RUS,RU,Russia
spain,Spanish,ESP,ES,Spain
turkey,Turkish,TUR,TR,Turkey
united_kingdom,English,GBR,GB,United Kingdom
uruguay,Spanish,URY,UY,Uruguay
venezuela,Spanish,VEN,VE,Venezuela
united_states_of_america,English,USA,US,United States of America
republic_of_korea,Korean,KOR,KR,Republic of Korea
"""

# Alternative codes and names listed in the dictionary, keyed by file name.
LISTED_ALIASES = {
    "united_kingdom": ["GB", "UK", "Great Britain"],
    "united_states_of_america": ["US", "United States", "USA"],
    "republic_of_korea": ["KR", "South Korea"],
}

# Maps language names in the catalog to their standard spelling.
SPELLING_CORRECTIONS = {"portugese": "portuguese"}


def default_catalog(spark: SparkSession) -> Catalog:
    """Return the built-in catalog. Lookups also accept every alpha-2 code and either spelling of Portuguese."""
    files, languages, alpha3_codes, alpha2_codes, names = zip(
        *(line.split(",") for line in COUNTRY_FILES.splitlines())
    )

    # DataFrames created from Arrow tables have size statistics, so Spark can plan broadcast joins up front.
    def create_df(**columns: Sequence) -> DataFrame:
        return spark.createDataFrame(pa.table(columns))

    def create_alias_df(aliases: Mapping[str, list[str]]) -> DataFrame:
        return create_df(file_name=list(aliases), aliases=list(aliases.values()))

    return Catalog(
        entries=create_df(
            file_name=files,
            language=languages,
            abbr=alpha3_codes,
            name_in_dataset=names,
        ),
        aliases=create_alias_df(LISTED_ALIASES),
        unlisted_aliases=create_alias_df(
            {file: [code] for file, code in zip(files, alpha2_codes)}
        ),
        respellings=SPELLING_CORRECTIONS,
    )
