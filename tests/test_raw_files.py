"""Training on and scoring folders of csv, bzip2 and zip files."""

import bz2
import os
import random
import zipfile

from delaycast.layout import HEADER_LINE
from delaycast.plans import raw_files


def _flights(seed, n):
    """Made-up flights whose arrival delay follows their departure delay."""
    rng = random.Random(seed)
    lines = [HEADER_LINE]
    for k in range(n):
        hour, late, taxi = rng.randint(5, 21), rng.randint(-10, 90), rng.randint(5, 30)
        a, b = rng.sample(["AAA", "BBB", "CCC"], 2)
        lines.append(
            f"2017,{k % 12 + 1},{k % 28 + 1},{k % 7 + 1},{hour}{late % 60:02d},{hour}00,{hour + 1}30,{hour + 1}15,"
            f"X{k % 3},{k},N1,75,75,50,{late + taxi - 15},{late},{a},{b},{rng.randint(100, 900)},5,{taxi},0,NA,0,NA,NA,NA,NA,NA"
        )
    return "\n".join(lines) + "\n"


def test_models_learn_from_files_and_score_others(spark, scratch):
    past, new = os.path.join(scratch, "past"), os.path.join(scratch, "new")
    os.makedirs(past)
    os.makedirs(new)
    with open(os.path.join(past, "a.csv"), "w") as f:
        f.write(_flights(1, 200))
    with open(os.path.join(past, "b.csv.bz2"), "wb") as f:
        f.write(bz2.compress(_flights(2, 200).encode()))
    with zipfile.ZipFile(os.path.join(past, "c.zip"), "w") as z:
        z.writestr("c.csv", _flights(3, 200))
    with open(os.path.join(new, "d.csv"), "w") as f:
        f.write(_flights(4, 50))

    report = {r["model"]: r["r2"] for r in raw_files.train_on_files(spark, past).collect()}
    assert set(report) == {"lr", "dt", "lr_pca"} and report["lr"] > 0.9
    scored = raw_files.score_files(spark, new, trained_on=past).collect()
    assert len(scored) == 50
    assert all(abs(r["prediction"] - r["ArrDelay"]) < 15 for r in scored)
