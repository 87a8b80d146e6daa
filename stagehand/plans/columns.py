"""Declared columns of the source tables, used by reference SQL in tests."""

#: Declared columns of the source tables with their Spark type spelling.
SOURCE_COLUMNS = {
    "organizations": [
        ("org_id", "LongType()"), ("object_id", "StringType()"), ("entity_type", "StringType()"),
        ("name", "StringType()"), ("normalized_name", "StringType()"), ("category_code", "StringType()"),
        ("status", "StringType()"), ("founded_at", "DateType()"), ("closed_at", "DateType()"),
        ("domain", "StringType()"), ("homepage_url", "StringType()"), ("country_code", "StringType()"),
        ("city", "StringType()"), ("description", "StringType()"), ("tag_list", "StringType()"),
        ("created_at", "TimestampNTZType()"), ("updated_at", "TimestampNTZType()"),
    ],
    "people": [
        ("person_id", "LongType()"), ("object_id", "StringType()"), ("first_name", "StringType()"),
        ("last_name", "StringType()"), ("birthplace", "StringType()"), ("affiliation_name", "StringType()"),
    ],
    "relationships": [
        ("relationship_id", "LongType()"), ("person_object_id", "StringType()"),
        ("relationship_object_id", "StringType()"), ("start_at", "DateType()"), ("end_at", "DateType()"),
        ("is_past", "BooleanType()"), ("sequence", "IntegerType()"), ("title", "StringType()"),
        ("created_at", "TimestampNTZType()"), ("updated_at", "TimestampNTZType()"),
    ],
    "funding_rounds": [
        ("funding_round_id", "LongType()"), ("object_id", "StringType()"), ("funded_at", "DateType()"),
        ("funding_round_type", "StringType()"), ("funding_round_code", "StringType()"),
        ("raised_amount_usd", "DoubleType()"), ("raised_amount", "DoubleType()"),
        ("raised_currency_code", "StringType()"), ("pre_money_valuation_usd", "DoubleType()"),
        ("post_money_valuation_usd", "DoubleType()"), ("participants", "IntegerType()"),
        ("source_url", "StringType()"), ("source_description", "StringType()"),
        ("created_at", "TimestampNTZType()"), ("updated_at", "TimestampNTZType()"),
    ],
    "investments": [
        ("investment_id", "LongType()"), ("funding_round_id", "LongType()"), ("funded_object_id", "StringType()"),
        ("investor_object_id", "StringType()"), ("created_at", "TimestampNTZType()"),
        ("updated_at", "TimestampNTZType()"),
    ],
    "acquisitions": [
        ("acquisition_id", "LongType()"), ("acquiring_object_id", "StringType()"),
        ("acquired_object_id", "StringType()"), ("term_code", "StringType()"), ("price_amount", "DoubleType()"),
        ("price_currency_code", "StringType()"), ("acquired_at", "DateType()"), ("source_url", "StringType()"),
        ("source_description", "StringType()"), ("created_at", "TimestampNTZType()"),
        ("updated_at", "TimestampNTZType()"),
    ],
}
