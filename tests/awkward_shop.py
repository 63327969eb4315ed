"""Shop test data in which nearly every row is an edge case. All people, passwords and malformed text are synthetic."""

from __future__ import annotations

import json

from tests.builders import commit, customer, landed, order, product, response

ORDERS = [
    # Pull 3 arrives before pull 2.
    order(1, 1, [(1, 2), (1, 2), (2, 1)]),
    order(1, 2, [(1, 2), (3, 1)], pull=3),
    order(1, 1, [(1, 9)], pull=2),
    order(1, 2, [(1, 2), (3, 5)], date="2024-03-01T12:00:00+02:00", pull=4),
    # The latest version has no valid order lines.
    *(order(order_id, 3, [(2, 4)], date="2024-02-11") for order_id in (2, 3, 4, 5)),
    order(2, 3, [], pull=4),
    order(3, 3, None, pull=4),
    order(4, None, [(2, 4)], pull=4),
    order(5, 3, [None, (None, 3)], pull=4),
    # Duplicate key in one pull; deleted and reinserted; permanently deleted; null array changed to empty.
    order(6, 1, [(2, 1)], pull=4),
    order(6, 1, [None, (2, 7), (4, None)], pull=4),
    order(7, 4, [(3, -2), (99, 1)], date="2024-03-31T23:30:00-08:00"),
    order(7, 4, [(99, 1), (3, -2)], date="2024-03-31T23:30:00-08:00", pull=3),
    order(8, 77, [(5, None)], date="2023-12-31T23:59:59.999Z", pull=2),
    order(9, 1, None, pull=2),
    order(9, 1, [], pull=3),
    order(None, 1, [(1, 100)], pull=2),
    order(None, None, None, date=None, pull=0),
    # Valid, boundary and malformed dates.
    *(
        order(
            20 + index,
            5,
            [(index % 9 + 1, index - 2), (1, 1), (2, 1), (3, 0)],
            date=date,
            pull=2 + index % 3,
        )
        for index, date in enumerate(
            [
                " 2024-03-10 02:30:00 ",
                "2024-03-10T03:00:00Z",
                "2024-03-10T03:30:00.001Z",
                "2024-03-10T09:00:00.001+05:30",
                "2024-03-30T02:30:00Z",
                "2024-03-30T02:29:59.999999Z",
                "2024-04-19T02:30:00Z",
                "2024-05-09T00:00:00Z",
                "2024-05-08T23:59:59Z",
                "1969-12-31T23:59:59.9995Z",
                "2035-01-01",
                "2024-02-30",
                "2024-13-01T00:00:00Z",
                "2024-03-01T25:00:00Z",
                "01/03/2024",
                "10:15:00",
                "2024-03-01\n",
                "now",
                "",
                None,
                "0001-01-01T00:00:00",
                "1582-10-10",
                "9999-12-31T23:59:59Z",
            ]
        )
    ),
    # The same weekday in most weeks.
    *(
        order(60 + day, 6, [(2, 1), (99, 1)] * (day % 3 + 1), date=f"2024-01-{day:02}")
        for day in (1, 8, 22, 29)
    ),
    order(-5, -1, [(-10, 1), (10, 2), (0, 1)], pull=4),
    order(0, 0, [(0, 3), (6, 0)], date="2024-01-15", pull=4),
]

PRODUCTS = [
    product(1, 10.005, "men's shoes", 4.5),
    product(1, 12.012, "MEN'S SHOES", 4.5, pull=3),
    product(1, None, "men's shoes", 4.5, pull=2),
    product(1, 10.005, "men's shoes ", 4.49, pull=4),
    product(2, 19.995, "e-bike  spares", 3.5, pull=2),
    product(2, 99.0, "e-bike  spares", 3.5, pull=3),
    product(2, 24.0, "e-bike  spares", 3.5, pull=3),
    product(3, 100.0, "café\tware", 2.5),
    product(3, 0.0, "CAFÉ\tWARE", 2.5, pull=2),
    product(3, 80.0, "café\tware", None, pull=4, title=None),
    product(4, 99999999.995, None, -1.0),
    product(5, 99999999.994, "", 7.0),
    product(6, -2.675, "tools", 2.49, pull=5),
    product(7, float("inf"), "tools"),
    {**product(8, float("nan"), "tools"), "rating": None},
    product(0, 1.0, "tools"),
    product(-10, 1.0, "tools"),
    product(50, 5.0, "never sold"),
    product(None, 5.0, "tools"),
]

CUSTOMERS = [
    customer(
        1,
        "o'neil",
        "mc-donald  jr",
        "NEW york",
        " Ann@Example.test ",
        "+1 (555) 010-0001",
    ),
    customer(
        1,
        "o'neil",
        "mc-donald  jr",
        "new YORK",
        " Ann@Example.test ",
        "+1 (555) 010-0001",
        pull=2,
    ),
    customer(2, None, "lee", " oslo", "ann@example.test", "555 0102"),
    customer(3, "ÉVA", "жук", None, "@", "5550102"),
    customer(3, "ÉVA", "жук", None, None, "5550102", pull=2),
    customer(4, "", "", "", "@", "000", pull=2),
    customer(4, "", "", "", "x.example.test", "000", pull=2),
    {**customer(5, email="a@", phone="555010"), "name": None, "address": None},
    customer(6, email="a@", phone="555010"),
    customer(-1, phone="15550100001"),
    customer(None, email="ann@example.test", pull=2),
]

ORDER_LINES = [
    '{"id": 1, "userId": 2, "date": "2024-03-01", "products": [{"productId": 1, "quantity": 4}], "__v": 0}',
    '{"id": 2, "userId": 2, "products": [{"productId": 1, "quantity": 2}, {"productId": 1, "quantity": 2}]}',
    '{"id": "3", "userId": 7.0, "date": 20240301, "products": [{"productId": "2", "quantity": 1.5}]}',
    '{"products": [7, {"productId": 2, "quantity": 3, "gift": true}, null, [1], "{}", {}], "id": 4, "userId": 5}',
    '{"id": 5, "userId": 5, "date": null, "products": {"productId": 1, "quantity": 1}}',
    '{"id": 6, "userId": null, "products": [{"productId": 9, "quantity": {"n": 1}}, {"productId": 2}]}',
    '{"id": 7, "userId": 1, "products": []}',
    '{"ID": 8, "userid": 1, "products": [{"productId": 1, "quantity": -1}]}',
    '{"id": 9223372036854775808, "userId": -9223372036854775808, "products": [{"productId": 1}]}',
    ' \t{"id": 10, "userId": 1, "products": [{"productId": 77, "quantity": 1}]} \r',
    "{}",
]
CUSTOMER_LINES = [
    '{"id": 1, "password": "not-a-real-one", "name": {"firstname": "\\u00e9va", "lastname": "a\\"b\\n"}}',
    '{"id": 2, "address": {"city": "оslo", "number": "9b", "zipcode": 163, "geolocation": {"lat": 1, "alt": 2}}}',
    '{"id": 3, "name": "ann", "address": [], "email": true, "phone": null}',
    '{"id": 4, "address": {"geolocation": 5, "street": "kept"}}',
    '{"id": null, "password": "not-a-real-one"}',
    '{"id": "", "username": "😀"}',
    '{"id": [1], "username": "x"}',
    "{}",
]
PRODUCT_LINES = [
    '{"id": 1, "title": "a\\tb", "price": 695, "category": "Tools", "rating": {"rate": 4, "count": "many"}}',
    '{"id": 1, "price": 10.005, "category": "TOOLS"}',
    '{"id": 2, "price": "12.5", "category": "tools ", "rating": null, "tags": ["x"]}',
    '{"id": 3, "price": "NaN", "rating": {"rate": "Infinity", "count": 1e2}}',
    '{"id": 9, "price": 1e9, "rating": 4.5}',
    '{"id": 7.0, "price": 1}',
]
NON_OBJECT_LINES = [
    "",
    " \t",
    "upstream timed out",
    '{"id": 11, "userId": 1, "password": "not-a-real-one", "products": [{"productId": 1, "quantity": 1}, {"pro',
    '{"id": 12, "userId": 1, "products": [{"productId": 1, "quantity": 1}]} trailing',
    '{"id": 13, "userId": 1, "products": [{"productId": 1, "quantity": 1}]}{"id": 14}',
    '{"id": 15, "name": {"firstname": tru}, "rating": {"rate": tru}, "products": [{"productId": tru}]}',
    '[{"id": 16, "userId": 1, "products": [{"productId": 1, "quantity": 1}]}]',
    "{'id': 17}",
    "null",
    "18",
]


def _json_array(lines: list[str]) -> str:
    return "[\n" + ",\n".join(lines) + "\n]\n"


RESPONSES = [
    response("orders", _json_array(['{"id": 2, "userId": 2, "products": []}']), pull=2),
    response("orders", _json_array(ORDER_LINES)),
    response("orders", _json_array(ORDER_LINES)),
    response(
        "customers",
        _json_array([*CUSTOMER_LINES, "null", "7", '"text"', '"{\\"id\\": 5}"']),
    ),
    response("products", _json_array(PRODUCT_LINES)),
    response("products", '[{"id": 2, "price": 3}, {"id": 2, "price": 4}]', pull=2),
    *(
        response(
            "orders",
            json.dumps(
                [
                    {
                        "id": 1,
                        "userId": page,
                        "products": [{"productId": 2, "quantity": page}],
                    }
                ]
            ),
            2,
        )
        for page in range(12, 0, -1)
    ),
    *(
        response("orders", body, pull=2)
        for body in (None, "", "[]", '[{"id": 3}', '{"error": "slow down"}', "[1] [2]")
    ),
    response("reviews", '[{"id": 1, "stars": 5}]'),
]


def _commit_info_action(
    timestamp: int | None,
    operation: str | None = "WRITE",
    rows: str | None = None,
    **parameters: str,
) -> str:
    metrics = {"numOutputRows": rows, "numOutputBytes": "100"} if rows else None
    info = {
        "timestamp": timestamp,
        "operation": operation,
        "operationParameters": parameters,
        "operationMetrics": metrics,
    }
    return json.dumps({"commitInfo": info})


def _add_action(
    path: str | None, size: int | None, stats: dict | str | None = None
) -> str:
    stats = json.dumps(stats) if isinstance(stats, dict) else stats
    return json.dumps({"add": {"path": path, "size": size, "stats": stats}})


def _remove_action(path: str, size: int | None) -> str:
    return json.dumps({"remove": {"path": path, "size": size}})


def _txn_action(app_id: str | None, version: int | None) -> str:
    return json.dumps({"txn": {"appId": app_id, "version": version}})


HOUR_MS = 3_600_000
STATS = {
    "numRecords": 5,
    "minValues": {"id": -1, "ID": 0.5, "zip": "0163", "only_bounds": 1},
    "maxValues": {"id": 1e20, "ID": 2, "zip": "9999"},
    "nullCount": {"id": 0, "ID": 2, "zip": 1, "no_bounds": 5},
}
BRONZE_COMMITS = [
    [
        _txn_action("q1", 0),
        _commit_info_action(HOUR_MS, rows="5", queryId="q1", epochId="0"),
        _add_action("f", 9, STATS),
    ],
    [
        '{"commitInfo": {"timest',
        _commit_info_action(3 * HOUR_MS, rows="x"),
        _commit_info_action(1, "LATER"),
        _txn_action("q1", 1),
    ],
    [
        _txn_action("q2", 0),
        _txn_action("q2", 3),
        _txn_action("q3", None),
        _txn_action(None, 9),
        _add_action("g", None, STATS),
    ],
    [
        _commit_info_action(HOUR_MS - 1, rows="7", epochId="one"),
        _txn_action("q2", 1),
        _add_action("h", 4, '{"numRec'),
    ],
    [
        _commit_info_action(90 * HOUR_MS),
        _add_action(None, 4),
        _add_action("i", 4, '{"numRecords": 1} tail'),
    ],
    [_commit_info_action(99 * HOUR_MS) + " tail"],
]
COMMITS = [
    *(
        row
        for version, lines in enumerate(BRONZE_COMMITS)
        for row in commit("a", "bronze/orders", version, *lines)
    ),
    *commit("a", "silver/orders", 0, _commit_info_action(50 * HOUR_MS)),
    *commit(
        "a",
        "silver/orders",
        1,
        _commit_info_action(HOUR_MS, None).replace("commitInfo", "commit\\u0049nfo"),
    ),
    *commit(
        "a",
        "gold/customer_revenue",
        0,
        _commit_info_action(HOUR_MS),
        _add_action("f", 1, STATS),
        _add_action("g", 2, STATS),
        _add_action("g", 3),
    ),
    *commit(
        "a",
        "gold/customer_revenue",
        1,
        _commit_info_action(49 * HOUR_MS),
        _remove_action("f", 1),
        _remove_action("g", None),
        _remove_action("x", 8),
    ),
    *commit(
        "a",
        "gold/customer_revenue",
        2,
        _commit_info_action(None),
        _remove_action("f", 1),
        _add_action("f", 6, {"nullCount": {"id": 1}}),
    ),
    *commit("b", "scratch/other", 0, "not json"),
    *commit("c", "bronze/orders", 0, _commit_info_action(HOUR_MS)),
]

DATASETS = {
    "order_snapshots": ORDERS,
    "product_snapshots": PRODUCTS,
    "customer_snapshots": CUSTOMERS,
    "landed_orders": [
        *landed("orders_20240310_023000.json", *ORDER_LINES, *NON_OBJECT_LINES),
        *landed("orders_20240230_000000.json", *ORDER_LINES[:2]),
        *landed("_odd name/100%+é_20231231_235959.json", ORDER_LINES[0]),
        *landed("..", ORDER_LINES[0]),
        *landed("", ORDER_LINES[0]),
        *landed("only_blank.json", ""),
    ],
    "landed_customers": landed(
        "customers_20240310_023000.json", *CUSTOMER_LINES, *NON_OBJECT_LINES
    ),
    "landed_products": landed(
        "products_20240310_023000.json", *PRODUCT_LINES, *NON_OBJECT_LINES
    ),
    "api_responses": RESPONSES,
    "commit_log": COMMITS,
}
