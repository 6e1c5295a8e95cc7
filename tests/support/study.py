"""Expected study parameters, defined independently of the code under test."""

MEASURES = [
    *[
        "bedroomcnt",
        "bathroomcnt",
        "sq_ft",
        "latitude",
        "longitude",
        "taxvaluedollarcnt",
    ],
    *[
        "taxval_sqft",
        "age",
        "fireplacecnt",
        "garagecarcnt",
        "garagetotalsqft",
        "hashottuborspa",
    ],
    "poolcnt",
]
PREDICTORS = [
    "bedroomcnt",
    "bathroomcnt",
    "sq_ft",
    "latitude",
    "longitude",
    "taxval_sqft",
]
LOCATION = ["latitude", "longitude"]
FACTORS = ["fips", "regionidzip", "propertylandusetypeid", "bedroomcnt", "bathroomcnt"]
TESTED_PAIRS = [
    ("bathroomcnt", "bedroomcnt"),
    ("sq_ft", "logerror"),
    ("taxval_sqft", "logerror"),
]

SEGMENTATIONS = {
    "bedbath": (["bedroomcnt", "bathroomcnt"], 3),
    "bedbathsqft": (["bedroomcnt", "bathroomcnt", "sq_ft"], 3),
    "bedbathtaxvaluepersqft": (["bedroomcnt", "bathroomcnt", "taxval_sqft"], 3),
    "latlong": (LOCATION, 4),
}
UNSCALED_SEGMENTATIONS = {
    "bathsqft": (["bathroomcnt", "sq_ft"], 4),
    "bathbed": (["bathroomcnt", "bedroomcnt"], 3),
}
CLUSTER_PANELS = [
    ("bedbath", "bedroomcnt", "bathroomcnt"),
    ("bedbathsqft", "bedroomcnt", "bathroomcnt"),
    ("bedbathsqft", "bedroomcnt", "sq_ft"),
    ("bedbathsqft", "bathroomcnt", "sq_ft"),
    ("latlong", "longitude", "latitude"),
]
