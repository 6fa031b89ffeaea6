"""The traffic that requests are made from when no profiles are given."""

from pyspark.sql import DataFrame, SparkSession

# Service, share of traffic, mean and deviation of ln latency (ms), endpoints.
SERVICES = [
    ("auth-service", 0.15, 3.5, 0.8, ["/login", "/logout", "/refresh-token", "/verify"]),
    ("user-service", 0.18, 3.0, 0.6, ["/users", "/users/profile", "/users/settings", "/users/search"]),
    ("search-service", 0.2, 4.0, 1.0, ["/search", "/search/suggest", "/search/autocomplete"]),
    ("recommendation-engine", 0.12, 4.5, 1.2, ["/recommend", "/recommend/similar", "/recommend/trending"]),
    ("payment-service", 0.08, 4.2, 0.9, ["/pay", "/refund", "/status", "/webhook"]),
    ("notification-service", 0.07, 2.5, 0.5, ["/notify", "/subscribe", "/unsubscribe"]),
    ("inventory-service", 0.06, 3.2, 0.7, ["/stock", "/reserve", "/release"]),
    ("analytics-service", 0.05, 3.8, 0.8, ["/track", "/report", "/aggregate"]),
    ("media-service", 0.05, 5.0, 1.5, ["/upload", "/download", "/transcode"]),
    ("gateway-service", 0.04, 2.0, 0.4, ["/route", "/healthcheck"]),
]
# Beta parameters of every service's relevance scores.
RELEVANCE_A, RELEVANCE_B = 2.0, 5.0
STATUS_WEIGHTS = [(200, 0.9), (201, 0.03), (400, 0.02), (404, 0.015), (500, 0.015), (502, 0.01), (503, 0.01)]
# Equally likely.
REGIONS = ["us-east-1", "us-west-2", "eu-west-1", "ap-south-1", "ap-northeast-1"]


def service_profiles(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(name, share, mu, sigma, RELEVANCE_A, RELEVANCE_B, paths) for name, share, mu, sigma, paths in SERVICES],
        "service_name string, traffic_weight double, latency_mu double, latency_sigma double, "
        "relevance_a double, relevance_b double, endpoints array<string>",
    )


def status_weights(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(STATUS_WEIGHTS, "status_code int, weight double")


def region_weights(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(r, 1.0) for r in REGIONS], "region string, weight double")
