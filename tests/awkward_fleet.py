"""Random fleet telemetry with a high rate of edge cases.

All data is synthetic, including the hosts and the deliberately malformed text. Timestamps use a
coarse grid so that they produce ties and fall on the boundaries of periods, gaps and outages.
"""

import json
import random

from tests.support import INF, NAN, START, ts_at

SINK_IDS = range(1, 19)
LISTENER_IDS = range(21, 27)
UNKNOWN_REPORTER_IDS = {18, 26}

METRIC_PATHS = [
    ("jvm.heap.used", "gauge"),
    ("jvm.heap.max", "gauge"),
    ("jvm.heap.usage", "gauge"),
    ("executor.threadpool.completeTasks", "gauge"),
    ("writer.records", "meter"),
    ("writer.flushTime", "timer"),
]
EDGE_CASE_PATHS = [
    ("JVM heap-used", "counter"),
    ("jvm📦heapİusage", "gauge"),
    ("jvm_heap_used", "histogram"),
    ("old.jvm.heap.used", "gauge"),
    ("writer.records_total", "gauge"),
    ("writer.flushTime.count", "counter"),
    ("writer_flushtime", "histogram"),
    ("Zähler.İşlem K\n", "counter"),
    ("5xx.responses", "meter"),
    ("", "gauge"),
    ("sets", "set"),
]
EDGE_CASE_NAMES = [
    "application",
    "application.uptime",
    "applicationMaster.a.B-c",
    "Application.x.y",
]
EDGE_CASE_GAUGES = [
    *(
        ("number", text)
        for text in ["NaN", "Infinity", "-Infinity", "1.5E-5", "-1", " 7", "7\n"]
    ),
    *(("number", text) for text in ["inf", "1d", "0x1p3", "", None]),
    *(("boolean", text) for text in ["true", "false", "TRUE"]),
    ("other", "12"),
    ("null", None),
    (None, "3"),
]
QUANTILES = ["p50", "p75", "p95", "p98", "p99", "p999"]
EVENT_PREFIX = "org.apache.spark.sql.streaming.StreamingQueryListener$"
BODY_LINES = [
    "# HELP up Whether it is up.",
    "# HELP up ",
    "# HELP up",
    "# HELP pause Pauses,  timed. ",
    "# TYPE up gauge",
    "# TYPE up counter",
    "# TYPE pause summary",
    "# TYPE broken",
    "up 1.0",
    "up{} -Inf",
    "up 1.0 1700000000",
    'pause{quantile="0.5",} 1.5E-5',
    'pause{note="a} b",,} NaN',
    "pause_count +Inf",
    "9up 1",
    "up  2",
    "",
]


class EdgeCaseFleet:
    """Seeded generator that builds every telemetry table as a list of dictionaries."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = lambda *choices: self.random.choice(choices)

    def tables(self):
        """Return all tables by name, adding duplicates to those with at-least-once delivery."""
        at_least_once_tables = {
            "readings": self.readings(),
            "progress": self.progress(),
            "observations": self.observations(),
            "registry_dumps": self.registry_dumps(),
            "jvm_samples": self.jvm_samples(),
            "progress_lines": self.progress_lines(),
            "event_log_lines": self.event_log_lines(),
            "driver_log_lines": self.text_log_lines(),
            "push_log": self.push_log(),
        }
        return {
            "reporters": list(self.reporters()),
            "gateway_outages": list(self.outages()),
            "alert_rules": list(self.alert_rules()),
            **{
                name: self.with_copies(list(rows))
                for name, rows in at_least_once_tables.items()
            },
            "incident_tickets": list(self.incident_tickets()),
        }

    def with_copies(self, rows):
        rows += self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def usually(self, default, *edge_cases, odds=0.12):
        return self.pick(*edge_cases) if self.random.random() < odds else default

    def clock(self, count):
        """Yield (seconds, seq) pairs. Sequence numbers are unique but may be out of order."""
        seconds = self.pick(0, 0, 30, 300, 600)
        for seq in range(count):
            seconds += self.usually(
                10, 0, 0.5, 5, 15, 25, 30, 60, 70, 80, 400, odds=0.3
            )
            yield seconds, self.usually(seq, 1000 - seq)

    def report(self, reporter_id, seconds, seq):
        delay = self.usually(1, -2, 120, 120.5, 4000)
        report = {"reporter_id": reporter_id, "ts": ts_at(seconds), "seq": seq}
        return {**report, "received_at": ts_at(seconds + delay)}

    def damaged(self, document, **json_options):
        text = json.dumps(document, **json_options)
        corrupt = [
            text[: len(text) // 2],
            f"{text} x",
            f"{text}]",
            f"{text},{text}",
            f"[{text}]",
            "",
        ]
        return self.usually(
            text, f" {text}\t", text.replace('"', "'"), "null", *corrupt
        )

    def mistyped(self, fields, odds=0.04):
        """Return the fields with a few randomly dropped or given a value of another type."""
        bad_values = (None, "12", 1.5, True, [1], {"a": 1}, 2**63)
        retained = [name for name in fields if self.random.random() > odds]
        return {
            name: self.usually(fields[name], *bad_values, odds=odds)
            for name in retained
        }

    def reporters(self):
        for reporter_id in sorted({*SINK_IDS, *LISTENER_IDS} - UNKNOWN_REPORTER_IDS):
            yield {
                "reporter_id": reporter_id,
                "reporter_kind": "sink" if reporter_id in SINK_IDS else "listener",
                "app_id": self.usually(
                    f"app{reporter_id % 2}", f"lone{reporter_id}", odds=0.2
                ),
                "driver": self.usually("main", None, "", "a b+~*%", odds=0.2),
                "cluster_id": self.usually(
                    "prod", None, "Prod", "undefined", "Süd/2", odds=0.3
                ),
                "instance": self.usually("10.0.0.1", None, "10.0.0.2", odds=0.4),
                "job_id": self.usually(None, "", "run 1"),
                "gateway": self.usually(
                    "one.invalid:9091", None, "two.invalid:9091", odds=0.25
                ),
                "query_stats": self.pick(True, True, False, None),
                "started_at": START,
                "exit_code": self.pick(0, 0, 52, 143, None),
            }

    def names(self, reporter_id):
        executor = "driver" if reporter_id < 5 else self.usually("1", "", "a b")
        prefix = self.usually(
            f"application_1.{executor}.", "app-1.3.", "local-1.driver.", ""
        )
        paths = METRIC_PATHS + self.random.sample(EDGE_CASE_PATHS, 4)
        edge_case_metric = (
            self.pick(*EDGE_CASE_NAMES),
            self.usually("counter", "gauge"),
        )
        return [(prefix + path, kind) for path, kind in paths] + [edge_case_metric]

    def readings(self):
        for reporter_id in SINK_IDS:
            names = self.names(reporter_id)
            for seconds, seq in self.clock(self.usually(40, 1, 2, 8, odds=0.2)):
                for raw_name, kind in self.random.sample(names, len(names) - 2):
                    value = self.usually(self.pick(0.5, 0.8, 0.85, 0.9, 0.95, 1), 40, 0)
                    value_type, text = self.usually(
                        ("number", str(value)), *EDGE_CASE_GAUGES
                    )
                    yield {
                        **self.report(reporter_id, seconds, seq),
                        "raw_name": raw_name,
                        "kind": self.usually(kind, "counter", "timer", odds=0.02),
                        "value_type": value_type,
                        "value_text": text,
                        "metric_count": self.usually(
                            int(seconds), None, 0, -3, 2**40 + 1
                        ),
                        **{
                            name: self.usually(2e9, None, NAN, 3.0)
                            for name in QUANTILES
                        },
                    }

    def offsets(self, offset):
        topics = {"t": {"0": offset, "10": 2 * offset, "9": 2 * offset}}
        edge_cases = (
            {"t": {"0": 3}, "u": {}},
            {"logOffset": 3},
            {"t": {"0": "4"}},
            {**topics, "u": None},
        )
        return self.usually(self.damaged(self.usually(topics, *edge_cases)), None)

    def durations(self):
        phases = {
            "triggerExecution": self.usually(
                self.random.randrange(90, 110), 0, 10_000, 600_000
            ),
            "getBatch": self.pick(1, 2, 3),
            self.usually("getOffset", "latestOffset"): self.pick(1, 2, 3),
            "queryPlanning": self.pick(1, 2, 3),
        }
        return {phase: self.usually(ms, None) for phase, ms in phases.items()}

    def progress(self):
        for reporter_id in LISTENER_IDS:
            idle = False
            lagging = False
            watermark = START.replace(1970, 1, 1, 0, 0)
            for seconds, seq in self.clock(120):
                idle = self.usually(idle, not idle)
                lagging = self.usually(lagging, not lagging)
                watermark = self.usually(watermark, ts_at(seconds - 30), ts_at(0), None)
                query = (reporter_id + self.usually(0, 1, 2, odds=0.3)) % 7
                source = {
                    "description": self.usually(
                        f"FileStreamSource[/out/{query - 1}]", "x", None
                    ),
                    "start_offset": self.offsets(seq),
                    "end_offset": self.offsets(seq + 1),
                }
                state = [
                    {"num_rows_total": size}
                    for size in (int(seconds), self.pick(1, 2, None))
                ]
                yield {
                    **self.report(reporter_id, seconds, seq),
                    "query_id": f"q{query}",
                    "run_id": f"r{int(seconds // 1200)}-{reporter_id % 2}",
                    "query_name": self.pick("a", "b", None),
                    "batch_id": seq % 30,
                    "num_input_rows": (
                        self.usually(0, -1) if idle else self.random.randint(1, 50)
                    ),
                    "input_rows_per_second": self.usually(
                        9.5 if lagging else 1.0, NAN, INF, 0.0
                    ),
                    "processed_rows_per_second": self.usually(5.0, NAN, -INF, 9.5, 2.0),
                    "duration_ms": self.usually(self.durations(), None, {}),
                    "event_time": self.usually({"watermark_ts": watermark}, None),
                    "state_operators": self.usually(state, None, [], [None, state[0]]),
                    "sources": self.usually(
                        [source], None, [], [None, source], [source, source]
                    ),
                    "sink_description": self.usually(
                        f"FileSink[/out/{query % 6}]", "FileSink[]"
                    ),
                }

    def observations(self):
        for reporter_id in (1, 2, 7, 18):
            names = self.names(reporter_id)
            for seconds, seq in self.clock(400):
                raw_name, kind = self.usually(names[5], *names, odds=0.6)
                amount = self.usually(self.random.randrange(1000), 0, -5, 7, 10**15)
                row = {"raw_name": raw_name, "kind": kind, "amount": amount}
                yield {**self.report(reporter_id, seconds, seq), **row}

    def dumped_metric(self, kind):
        if kind == "gauge":
            return self.mistyped({"value": self.pick(3, 0.1, 2.5e-30, False)}, odds=0.2)
        unit = self.pick(
            "seconds", "milliseconds", "microseconds", "nanoseconds", "days"
        )
        quantiles = {name: self.pick(1, 0.27) for name in QUANTILES}
        return self.mistyped({"count": 2**53 + 1, **quantiles, "duration_units": unit})

    def registry_dumps(self):
        for reporter_id in (1, 5, 6, 7, 8, 18):
            names = self.names(reporter_id)
            for seconds, seq in self.clock(20):
                sections = {}
                for raw_name, kind in self.random.sample(names, self.usually(7, 0, 1)):
                    metric = self.usually(self.dumped_metric(kind), None, 5, odds=0.03)
                    sections.setdefault(f"{kind}s", {})[raw_name] = metric
                text = self.usually(
                    self.damaged(self.mistyped(sections)), None, odds=0.03
                )
                yield {**self.report(reporter_id, seconds, seq), "dump_json": text}

    def jvm_samples(self):
        family = "jvm_gc_collection_seconds"
        for reporter_id in (1, 5, 9, 18):
            for seconds, seq in self.clock(30):
                series = [
                    (stat, label)
                    for stat in ("sum", "count")
                    for label in ('gc="old"', "")
                ]
                for suffix, label_text in self.random.sample(
                    series, self.usually(4, 3)
                ):
                    yield {
                        **self.report(reporter_id, seconds, seq),
                        "metric_family": family,
                        "metric_type": "summary",
                        "help_text": "Time in each collector.",
                        "sample_name": f"{family}_{suffix}",
                        "label_text": label_text,
                        "sample_value": self.usually(seconds / 8, NAN, 0.0, 1.0),
                    }

    def progress_document(self):
        times = [
            f"2025-03-1{day}T00:00:0{second}.250Z"
            for day in "01"
            for second in range(5)
        ]
        edge_cases = (
            "2025-03-10T21:00:00Z",
            "2025-02-30T21:00:00Z",
            "2025-03-10 21:00:00",
            "soon",
        )
        throughput = {
            "numInputRows": self.usually(self.random.randrange(4), -1),
            "inputRowsPerSecond": self.usually(2.5, "NaN", 3),
            "processedRowsPerSecond": 1e21,
        }
        fields = {
            "id": self.pick("q1", "q2"),
            "runId": self.pick("r1", 'r"2\\'),
            "name": "größe ✓",
            "timestamp": self.usually(self.pick(*times), *edge_cases),
            "batchId": self.random.randrange(100),
            "durationMs": self.mistyped(self.durations()),
            "sources": [self.mistyped(throughput) for _ in range(self.pick(0, 1, 2))],
        }
        return self.mistyped({**fields, **throughput})

    def progress_lines(self):
        for reporter_id in LISTENER_IDS:
            for seq in range(40):
                text = self.usually(
                    self.damaged(self.progress_document()), None, odds=0.03
                )
                yield {"reporter_id": reporter_id, "seq": seq, "line_text": text}

    def logged_event(self):
        stage = {"Stage ID": self.pick(0, 1, 2), "Stage Attempt ID": self.pick(0, 1)}
        completion = {**stage, "Completion Time": 1741651200000 + self.pick(-1, 0, 5)}
        metrics = self.mistyped(
            {"JVMHeapMemory": 2**33, "9 Lives": 0.5, "GC": 0}, odds=0.2
        )
        run = {"id": "q1", "runId": f"r{self.random.randrange(9)}"}
        exception = self.pick(None, " E\n at")
        event_type, fields = self.pick(
            (
                f"{EVENT_PREFIX}QueryProgressEvent",
                {"progress": self.progress_document()},
            ),
            (f"{EVENT_PREFIX}QueryStartedEvent", {**self.progress_document(), **run}),
            (f"{EVENT_PREFIX}QueryTerminatedEvent", {**run, "exception": exception}),
            ("SparkListenerStageCompleted", {"Stage Info": self.mistyped(completion)}),
            (
                "SparkListenerStageExecutorMetrics",
                {"Executor ID": "1", **stage, "Executor Metrics": metrics},
            ),
            ("Other", {"about": f"{EVENT_PREFIX}QueryProgressEvent"}),
        )
        text = self.damaged({"Event": event_type, **self.mistyped(fields)})
        return self.usually(text, text.replace("Listener", "\\u004cistener"))

    def event_log_lines(self):
        for app_id in ("app1", "App1", "äpp"):
            for line_no in range(120):
                yield {
                    "app_id": app_id,
                    "line_no": line_no,
                    "line_text": self.logged_event(),
                }

    def text_log_lines(self):
        prefix = "[2025-03-10 21:00:00,000] INFO"
        for reporter_id in (21, 22, 26):
            entries = ['  "numInputRows" : 40\n}']
            for _ in range(25):
                document = self.damaged(self.progress_document(), indent=2)
                entries.append(f"{prefix} Streaming query made progress: {document}")
                entries.append(
                    self.usually(f"{prefix} Other: {{\n}}", "", "\tat a.B.c", odds=0.3)
                )
            line_no = 0
            for line in "\n".join(entries).split("\n"):
                line_no += self.usually(1, 7, 9000, 25_000, odds=0.02)
                if self.random.random() > 0.005:
                    yield {
                        "reporter_id": reporter_id,
                        "line_no": line_no,
                        "line_text": line,
                    }

    def push_log(self):
        label_pairs = ["driver/a+b", "cluster_id/S%C3%BCd%2F2"]
        edge_cases = (
            "job_id/%2520",
            "job_id/a%20b",
            "job_id/",
            "job_id",
            "driver/x",
            "zone/%g1",
        )
        failing = False
        for seconds, push_id in self.clock(300):
            failing = self.usually(failing, not failing, False)
            extra_pair = self.usually(
                f"executor/{int(seconds // 2000)}", *edge_cases, odds=0.3
            )
            labels = "/".join(self.random.sample([*label_pairs, extra_pair], 3))
            gateway = self.usually("one.invalid:9091", "two.invalid:9091", "")
            body = "\n".join(self.random.choices(BODY_LINES, k=9))
            status = (
                self.pick(None, 500) if failing else self.usually(202, 299, 300, 400)
            )
            yield {
                "push_id": push_id,
                "ts": ts_at(seconds),
                "url": f"http://{gateway}/metrics/job/j%41"
                + self.usually(f"/{labels}", "", "/"),
                "payload": self.usually(body, None, ""),
                "http_status": status,
            }

    def outages(self):
        spans = [
            ("one", 60, 200),
            ("one", 100, 300),
            ("one", 601.25, 603.25),
            ("two", 500, None),
        ]
        for outage_id, (gateway, start, end) in enumerate(spans, start=9000):
            downtime = {"down_from": ts_at(start), "down_to": end and ts_at(end)}
            yield {
                "outage_id": outage_id,
                "gateway": f"{gateway}.invalid:9091",
                **downtime,
            }

    def alert_rules(self):
        columns = (
            "sample_name quantile cluster_id fires_above threshold for_seconds".split()
        )
        rules = [
            ("jvm_heap_usage", None, None, True, 0.85, 30),
            ("jvm_heap_usage", None, "undefined", True, 0.5, 0),
            ("jvm_heap_usage", None, "prod", False, NAN, 0),
            ("writer_flushtime", "0.99", "prod", False, 1.0, 0),
            ("writer_flushtime_count", None, None, False, 0.0, 0),
            ("writer_records_total", None, "Prod", True, 100.0, 600),
        ]
        for rule_id, rule in enumerate(rules, start=9000):
            yield {"rule_id": rule_id, **dict(zip(columns, rule, strict=True))}

    def incident_tickets(self):
        for ticket_id in range(9000, 9080):
            start = 10 * self.random.randrange(250)
            yield {
                "ticket_id": ticket_id,
                "app_id": self.pick("app0", "app1", "APP1"),
                "reporter_id": self.pick(None, self.pick(*SINK_IDS)),
                "from_ts": ts_at(start),
                "to_ts": self.usually(
                    ts_at(start + self.pick(10, 10, 60, 0, -10)), None
                ),
                "confirmed": self.usually(True, False, None),
            }
