"""Hourly traffic and referral shares must add up to the daily reports."""

import os

import pytest

from logpulse.jobs import access


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_video_traffic_adds_up_to_daily_traffic(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    hourly = access.hourly_traffic(spark, tables).toPandas()
    assert hourly.hour.between(0, 23).all() and not hourly.duplicated(["day", "hour", "cms_type"]).any()
    video = hourly[hourly.cms_type == "video"].groupby("day").traffics.sum()
    assert video.to_dict() == access.daily_traffic(spark, tables).toPandas().groupby("day").traffics.sum().to_dict()
