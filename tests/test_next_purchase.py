"""Advice for customers, and how likely they are to return."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from martlet.plans.repurchase import repurchase_prediction
from martlet.plans.star import star_from_raw
from support import customer, line, order, product, star_of


def shop(spark, baskets):
    """A star in which each customer bought the products of one basket."""
    names = sorted({p for basket in baskets for p in basket})
    return star_of(spark, customers=[customer(f"c{c}") for c in range(len(baskets))],
                   products=[product(f"p{x:02}") for x in names],
                   orders=[order(f"o{c}", f"c{c}") for c in range(len(baskets))],
                   lines=[line(f"o{c}", at + 1, f"p{x:02}") for c, basket in enumerate(baskets)
                          for at, x in enumerate(basket)])


def returning(star, scores, first, last):
    """Share of pairs of a buyer and a non-buyer that the scores order rightly."""
    lines = star.fact.where("date_key IS NOT NULL").join(star.dim_customers, "customer_key")
    buyers = {x[0] for x in lines.where(F.col("date_key").between(first, last)).select("customer_id").distinct().collect()}
    yes = np.array([score for c, score in scores.items() if c in buyers])
    no = np.sort([score for c, score in scores.items() if c not in buyers])
    return (np.searchsorted(no, yes, "left") + np.searchsorted(no, yes, "right")).sum() / 2 / len(yes) / len(no)


def test_scores_cover_everyone_and_rank_well(spark, data_dir):
    star = star_from_raw(spark, f"{data_dir}/sf0.01")
    scores = dict(map(tuple, repurchase_prediction(star).collect()))
    past = star.fact.where("date_key < 20180701").join(star.dim_customers, "customer_key")
    orders = dict(map(tuple, past.groupBy("customer_id").agg(F.countDistinct("order_id")).collect()))
    assert scores.keys() == orders.keys() and all(0 <= x <= 1 for x in scores.values())
    assert returning(star, scores, 20180701, 20181227) >= returning(star, orders, 20180701, 20181227) - 0.03


def test_later_orders_move_no_score_and_few_customers_are_scored(spark):
    days = ["2016-01-05", "2017-05-05", "2018-01-05", "2018-06-30", "2018-07-01", "2018-12-05"]

    def scores(count):
        orders = [order(f"o{c}{at}", f"c{c}", purchase=f"{day} 10:00:00")
                  for c in range(6) for at, day in enumerate(days[:count]) if (at + 1) % (c + 1) == 0]
        star = star_of(spark, customers=[customer(f"c{c}") for c in range(6)], products=[product("p1")],
                       orders=orders, lines=[line(x[0], 1) for x in orders])
        return {x["customer_id"]: x["repurchase_score"] for x in repurchase_prediction(star).collect()}

    before, after = scores(4), scores(6)
    assert set(before) == {"c0", "c1", "c2", "c3"}
    assert before.keys() == after.keys() and all(abs(before[c] - after[c]) < 1e-6 for c in before)
    assert set(scores(1)) == {"c0"}
