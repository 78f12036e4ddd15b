"""Reports run over small tables written by the test, covering edge rows one by one."""

import os
import tempfile

from larder.plans.places.anchors import customer_anchor_distances
from larder.plans.survey.preferences import recommendations
from larder.sources.tables import SCHEMAS


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _tables(spark, with_gary: bool) -> str:
    folder = tempfile.mkdtemp(prefix="larder-small-")
    # Names, e-mails and places below are made up for the test.
    _write(spark, folder, "customer_data", [(1, "Ann", "Lee", "ann@example.com"), (2, "Bo", None, "bo@example.com"), (3, "Cy", "Ng", None)])
    _write(
        spark,
        folder,
        "customer_address",
        [(1, " Ashland ", "KY"), (2, "Oakland", "CA"), (3, "oakland", "CA"), (3, "Concord", "KY")],
    )
    _write(spark, folder, "customer_survey", [(1, 1, True), (1, 2, True), (2, 1, True), (3, 1, True), (3, 2, False)])
    cities = [
        (1, "CHICAGO", "IL", "Cook", 41.88, -87.63, None),
        (3, "ASHLAND", "KY", "Boyd", 38.48, -82.64, None),
        (4, "ASHLAND", "KY", "Boyd", 38.40, -82.70, None),
        (5, "OAKLAND", "CA", "Alameda", 37.80, -122.27, None),
    ]
    if with_gary:
        cities.append((2, "GARY", "IN", "Lake", 41.59, -87.35, None))
    _write(spark, folder, "us_cities", cities)
    return folder


def test_anchor_distances_multiply_and_miss(spark):
    out = customer_anchor_distances(spark, _tables(spark, with_gary=True))
    rows = sorted((tuple(r) for r in out.collect()), key=lambda r: (r[3], str(r)))
    # Customer 1 matches both Ashland rows; customer 2 has a NULL last name; customer 3's only
    # active answer counts and Concord, KY is not in the city table.
    assert [r[3] for r in rows] == [1, 1, 2, 3]
    assert rows[2][0] is None and rows[3][4] == 1
    assert rows[3][5] is None and rows[3][6] is None
    assert all(r[5] is not None for r in rows[:3])


def test_missing_anchor_gives_no_rows(spark):
    assert customer_anchor_distances(spark, _tables(spark, with_gary=False)).count() == 0


def test_recommendation_repeats_tags_per_matched_place(spark):
    points = spark.createDataFrame(
        [(1, "Ann", "Lee", "a@example.com", 10), (1, "Ann", "Lee", "a@example.com", 11), (2, "Bo", "Ng", "b@example.com", 12)],
        "customer_id bigint, first_name string, last_name string, email string, city_id bigint",
    )
    survey = spark.createDataFrame(
        [(1, 2, True), (1, 1, False), (2, 3, True), (2, 1, None), (2, 99, True), (3, 1, True)],
        "customer_id bigint, tag_id bigint, is_active boolean",
    )
    tags = spark.createDataFrame([(1, " vegan"), (2, "quick "), (3, None)], "tag_id int, tag_property string")
    # Recipe names and tag lists are made up for the test; one list is cut short on purpose.
    # The padded name sorts first, so it is the suggestion for "vegan" as well as "quick".
    recipe = spark.createDataFrame(
        [("r1", "  zesty vegan bowl", '["vegan", " quick"]'), ("r2", "apple vegan tart", '[" vegan"]'), ("r3", "x", '["vegan"')],
        "recipe_id string, recipe_name string, tag_list string",
    )
    got = {r["customer_id"]: tuple(r)[4:] for r in recommendations(points, survey, tags, recipe).collect()}
    assert got == {
        1: ("quick", "quick", "vegan", "Zesty Vegan Bowl"),
        2: ("vegan", None, None, "Zesty Vegan Bowl"),
    }


def test_nearest_supplier_with_places_lacking_coordinates(spark):
    from larder.plans.places.suppliers import nearest_supplier, supplier_k_nearest

    folder = tempfile.mkdtemp(prefix="larder-small-")
    # Names, e-mails and places below are made up for the test.
    _write(spark, folder, "customer_data", [(1, "Ann", "Lee", "a@example.com"), (2, "Bo", "Ng", "b@example.com"), (3, "Cy", "Oh", "c@example.com")])
    _write(spark, folder, "customer_address", [(1, "Nowhere", "KS"), (2, "Gary", "IN"), (3, "Atlantis", "ZZ")])
    _write(
        spark,
        folder,
        "us_cities",
        [
            (1, "GARY", "IN", "Lake", 41.59, -87.35, None),
            (2, "NOWHERE", "KS", "Void", None, None, None),
            (3, "CHICAGO", "IL", "Cook", 41.88, -87.63, None),
        ],
    )
    _write(
        spark,
        folder,
        "supplier_info",
        [(7, "North", "Chicago", "IL"), (5, "Hidden", "Nowhere", "KS"), (9, "Lost", "chicago", "IL")],
    )
    got = {r["customer_id"]: (r["supplier_id"], r["distance_km"]) for r in nearest_supplier(spark, folder).collect()}
    # Customer 1's place has no coordinates: every distance is NULL and the lowest id wins.
    # Customer 2 is placed: the supplier with coordinates wins; customer 3 matches no place.
    assert got[1] == (5, None)
    assert got[2][0] == 7 and 39.0 < got[2][1] < 40.0
    assert set(got) == {1, 2}
    ranks = sorted((r["customer_id"], r["rank"], r["supplier_id"], r["distance_km"]) for r in supplier_k_nearest(spark, folder).collect() if r["customer_id"] == 2)
    assert [(c, k, s) for c, k, s, _ in ranks] == [(2, 1, 7), (2, 2, 5)] and ranks[1][3] is None


def test_recipe_catalog_job_sets_aside_bad_lists(spark):
    import datetime as dt

    from larder.plans.recipes.catalog import write_recipe_catalog

    folder = tempfile.mkdtemp(prefix="larder-small-")
    day = dt.date(2020, 1, 1)
    # Recipes below are made up for the test; one tag list is cut short, one is not a list.
    rows = [
        ("1", " tomato  SOUP", '[" soup", "quick", "soup", ""]', 10, 3, day, "d"),
        ("1", " tomato  SOUP", '[" soup", "quick", "soup", ""]', 10, 3, day, "d"),
        ("2", None, None, 5, 1, day, None),
        ("3", "pie", "[]", 60, 4, day, "d"),
        ("4", "broken", '["a", "b', 1, 1, day, "d"),
        ("5", "object", '{"a": 1}', 1, 1, day, "d"),
    ]
    _write(spark, folder, "recipe", rows)
    run = tempfile.mkdtemp(prefix="larder-run-")
    path = write_recipe_catalog(spark, folder, run)
    got = {r["recipe_id"]: (r["name"], list(r["tags"])) for r in spark.read.parquet(path).collect()}
    assert got == {"1": ("Tomato  Soup", ["quick", "soup"]), "2": (None, []), "3": ("Pie", [])}
    from larder.sources.store import read_current

    assert sorted(r["recipe_id"] for r in read_current(spark, f"{run}/quarantine").collect()) == ["4", "5"]
    assert [(r["recipe_id"], r["rows"]) for r in read_current(spark, f"{run}/repeated").collect()] == [("1", 2)]


def test_contact_statuses(spark):
    from larder.plans.places.contacts import clean_contacts

    # Contacts below are made up for the test.
    rows = [
        (1, " Ann ", "Lee", " Ann@Example.com"),
        (2, "Bo", "Ng", "ann@example.com "),
        (3, "Cy", "Oh", None),
        (4, "Di", "Po", "   "),
        (5, "Ed", "Qu", "no-at-sign.example.com"),
        (6, "Fa", "Ru", "two@@example.com"),
        (7, "Gi", "Su", "nodot@example"),
        (8, "Ho", "Tu", "ok@example.org"),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["customer_data"])
    got = {r["customer_id"]: (r["first_name"], r["email"], r["email_status"]) for r in clean_contacts(df).collect()}
    assert got[1] == ("Ann", "ann@example.com", "shared") and got[2][2] == "shared"
    assert got[3][2] == "missing" and got[4][2] == "missing"
    assert got[5][2] == "invalid" and got[6][2] == "invalid" and got[7][2] == "invalid"
    assert got[8][2] == "ok"
