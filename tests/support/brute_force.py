"""Row-by-row reference implementations, in plain Python, of the jobs that read JSON.

Each public method of :class:`BruteForceOracle` yields the expected rows for the query with the
same name.
"""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import pairwise

from tests.support.tables import read_table_rows

NOT_JSON, ABSENT = object(), object()
BOX = "boxscoretraditionalv2"
EVENTS = "playbyplayv2"
FINDER = "leaguegamefinder"
ADVANCED = "boxscoreadvancedv2"
TRACKING = "leaguedashptstats"
HEADERS = {"min_played": "min", "period_no": "period", "dnp_comment": "comment"}
PULLS = {
    "schedule": [(FINDER, "")],
    "games": [],
    "teams": [("leaguedashteamstats", "")],
    "players": [("leaguedashplayerstats", ""), (TRACKING, "SpeedDistance")],
    "lineups": [("leaguedashlineups", "")],
}
LOG_RECORD_PATTERN = re.compile(
    r"(\S+) (?:DEBUG|INFO|WARNING|ERROR|CRITICAL) corr=([^ ]+) [^ ]+ (.*)", re.S
)


def parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return NOT_JSON


def parse_utc_time(value):
    if isinstance(value, str) and re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+00:00", value
    ):
        try:
            return datetime.strptime(value, "%Y-%m-%dT%H:%M:%S%z")
        except ValueError:
            return None
    return None


def is_nested(cell):
    return isinstance(cell, (list, dict))


def pad_game_id(game_id):
    return game_id if game_id is None else game_id.rjust(10, "0")


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def parse_cell(cell, data_type):
    if isinstance(cell, str) and data_type == "string":
        return cell
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", str(cell)):
        return None
    number = Decimal(str(cell))
    if data_type == "double":
        return float(number)
    if number != int(number):
        return None
    if data_type == "string":
        return str(int(number))
    limit = 2 ** (31 if data_type == "int" else 63)
    return int(number) if -limit <= number < limit else None


def find_result_set_violation(result_set):
    name, headers, rows = (
        result_set.get(field) for field in ("name", "headers", "rowSet")
    )
    if not isinstance(name, str) or not name:
        return "bad_name", None
    if not isinstance(headers, list) or not isinstance(rows, list):
        return "bad_field", None
    if not all(isinstance(header, str) for header in headers):
        return "bad_header", None
    for row_pos, row in enumerate(rows):
        if not isinstance(row, list) or len(row) != len(headers):
            return "bad_row", row_pos
    for row_pos, row in enumerate(rows):
        if any(map(is_nested, row)):
            return "nested_cell", row_pos
    return None


class Response:
    def __init__(self, row):
        self.__dict__.update(row)
        self.row = row
        self.pull = (self.league_id, self.season, self.endpoint, self.subject)
        self.document = parse_json(self.body) if self.http_status == 200 else NOT_JSON
        self.fields = self.document if isinstance(self.document, dict) else {}
        self.container = self.fields.get(
            "resultSets", self.fields.get("resultSet", ABSENT)
        )
        entries = (
            self.container if isinstance(self.container, list) else [self.container]
        )
        self.sets = [entry for entry in entries if isinstance(entry, dict)]
        self.verdict, self.set_pos, self.row_pos = self._judge()
        self.usable = self.verdict == "ok"

    def _judge(self):
        if not isinstance(self.document, dict):
            return "not_json" if self.document is NOT_JSON else "not_object", None, None
        if self.container is not ABSENT and not is_nested(self.container):
            return "bad_container", None, None
        for set_pos, result_set in enumerate(self.sets):
            if violation := find_result_set_violation(result_set):
                return violation[0], set_pos, violation[1]
        return "ok" if self.sets else "no_sets", None, None

    def reason(self):
        if self.http_status != 200:
            return "HTTPError" if self.error_class is None else self.error_class
        reasons = {"ok": None, "not_json": "JSONDecodeError", "not_object": "TypeError"}
        return reasons.get(self.verdict, "ValueError")

    def n_rows(self):
        return len(self.sets[0]["rowSet"])

    def table(self, schema, **defaults):
        headers = [header.lower() for header in self.sets[0]["headers"]]
        return [
            {
                name: (
                    parse_cell(row[headers.index(header)], data_type)
                    if (header := HEADERS.get(name, name)) in headers
                    else defaults.get(name)
                )
                for name, data_type in schema.items()
            }
            for row in self.sets[0]["rowSet"]
        ]


class BruteForceOracle:
    def __init__(self, data_dir, schema=()):
        """``schema`` maps the columns an ingest job parses from result sets to their data types."""
        self._dir, self._types = data_dir, dict(schema)
        rows = {row["payload_id"]: row for row in read_table_rows(data_dir, "payloads")}
        self._responses = sorted(
            map(Response, rows.values()), key=lambda r: (r.received_at, r.payload_id)
        )
        self._usable = [response for response in self._responses if response.usable]
        self._current = {response.pull: response for response in self._responses}
        self._seasons = sorted({pull[:2] for pull in self._current})
        self._files = sorted(
            read_table_rows(data_dir, "checkpoint_files"),
            key=lambda f: (f["saved_at"], f["file_id"]),
        )
        self._newest = {file["league_id"]: file for file in self._files}
        self._marks = {
            (league, domain, key): value
            for league, file in self._newest.items()
            for domain, key, value in self._marks_in(file)
        }

    @staticmethod
    def _marks_in(file):
        document = parse_json(file["body"])
        for domain, entries in document.items() if isinstance(document, dict) else ():
            if isinstance(entries, dict):
                yield from ((domain, key, value) for key, value in entries.items())

    def _messages(self, pattern):
        lines = {
            (row["log_id"], row["line_no"]): row
            for row in read_table_rows(self._dir, "run_logs")
        }
        for line_key, line in lines.items():
            record = LOG_RECORD_PATTERN.fullmatch(line["log_line"])
            if record and (logged_at := parse_utc_time(record[1] + "+00:00")):
                if match := re.fullmatch(pattern, record[3], re.S):
                    yield logged_at, line_key, line["league_id"], record[
                        2
                    ], match.groups()

    def _listed(self, league, season):
        response = self._current.get((league, season, FINDER, ""))
        if not response or not isinstance(response.fields.get("resultSets"), list):
            return {}
        for entry in response.sets:
            if isinstance(entry.get("headers"), list) and "GAME_ID" in entry["headers"]:
                col_pos = entry["headers"].index("GAME_ID")
                rows = entry.get("rowSet")
                first_rows = {}
                for row_pos, row in enumerate(rows if isinstance(rows, list) else ()):
                    cell = (
                        row[col_pos]
                        if isinstance(row, list) and len(row) > col_pos
                        else None
                    )
                    if type(cell) in (str, int):
                        first_rows.setdefault(str(cell), row_pos)
                return first_rows
        return {}

    def _games(self, league, season):
        for game_id in self._listed(league, season):
            responses = [
                self._current.get((league, season, e, game_id)) for e in (BOX, EVENTS)
            ]
            reasons = [
                response.reason() if response else "Missing" for response in responses
            ]
            reason = reasons[1] if reasons[0] is None else reasons[0]
            outcome = "loaded" if reason is None else "failed"
            if (league, "games", game_id) in self._marks:
                outcome, reason = "skipped", None
            box_rows, event_rows = (
                r.n_rows() if outcome == "loaded" else 0 for r in responses
            )
            yield dict(
                league_id=league,
                season=season,
                game_id=game_id,
                outcome=outcome,
                reason=reason,
                box_rows=box_rows,
                event_rows=event_rows,
            )

    def _pull_outcome(self, league, season, domain, endpoint, subject):
        if (league, domain, f"{endpoint}:{season}") in self._marks:
            return "skipped", None
        response = self._current.get((league, season, endpoint, subject))
        return (
            ("success", response) if response and response.usable else ("failed", None)
        )

    def _loaded(self, domain, stage=0):
        for league_season in self._seasons:
            stages = [
                self._pull_outcome(*league_season, domain, *pull)
                for pull in PULLS[domain]
            ]
            if stages[0][0] != "failed" and stages[stage][1]:
                yield stages[stage][1]

    def _loaded_rows(self, domain, stage=0):
        for response in self._loaded(domain, stage):
            for row in response.table(self._types, season=response.season):
                yield row | {"league_id": response.league_id}

    def _merged_games(self, table, endpoint):
        deleted_game_ids = set()
        for league, season in self._seasons:
            games = group_by(self._games(league, season), lambda game: game["outcome"])
            if games["loaded"]:
                deleted_game_ids |= {
                    game["game_id"] for game in games["loaded"] + games["failed"]
                }
            for game in games["loaded"]:
                response = self._current[league, season, endpoint, game["game_id"]]
                for row in response.table(
                    self._types, season=season, game_id=game["game_id"]
                ):
                    yield row | {"game_id": pad_game_id(row["game_id"])}
        for row in read_table_rows(self._dir, table):
            if pad_game_id(row["game_id"]) not in deleted_game_ids:
                yield row | {"game_id": pad_game_id(row["game_id"])}

    def ingest_schedule(self):
        replaced_seasons = {response.pull[:2] for response in self._loaded("schedule")}
        yield from self._loaded_rows("schedule")
        for row in read_table_rows(self._dir, "team_games"):
            if (row["league_id"], row["season"]) not in replaced_seasons:
                yield row | {"game_date": row["game_date"].isoformat()}

    def ingest_games(self):
        return self._merged_games("box_scores", BOX)

    def ingest_games_events(self):
        return self._merged_games("play_by_play", EVENTS)

    def ingest_teams(self):
        return self._loaded_rows("teams")

    def ingest_players(self):
        return self._loaded_rows("players")

    def ingest_player_tracking(self):
        return self._loaded_rows("players", stage=1)

    def ingest_lineups(self):
        return self._loaded_rows("lineups")

    def _run_domain(self, league, season, domain):
        if domain == "games":
            listing = self._current.get((league, season, FINDER, ""))
            if not listing or not isinstance(listing.document, dict):
                return "failed", 0
            attempted = [
                game
                for game in self._games(league, season)
                if game["outcome"] != "skipped"
            ]
            rows_written = sum(
                game["box_rows"] + game["event_rows"] for game in attempted
            )
            return "success" if attempted else "skipped", rows_written
        domain_outcome, rows_written = "skipped", 0
        for pull in PULLS[domain]:
            outcome, response = self._pull_outcome(league, season, domain, *pull)
            if outcome == "failed":
                return outcome, rows_written
            if response:
                domain_outcome = outcome
                rows_written = rows_written + response.n_rows()
        return domain_outcome, rows_written

    def ingest_all_domains(self):
        for league, season in self._seasons:
            outcome = None
            for step, domain in enumerate(PULLS, 1):
                aborted = outcome in ("failed", "not_run")
                outcome, n = (
                    ("not_run", 0)
                    if aborted
                    else self._run_domain(league, season, domain)
                )
                yield dict(
                    league_id=league,
                    season=season,
                    domain=domain,
                    step=step,
                    outcome=outcome,
                    rows_written=n,
                )

    def ingest_run_counters(self):
        artifacts_by_domain = {
            "schedule": ["schedule"],
            "teams": ["teams"],
            "lineups": ["lineups"],
            "games": [],
            "players": ["players", "player_tracking"],
        }
        totals, failed_seasons = Counter(), set()

        def record_rows_written(domain, artifact, n_rows):
            labels = f'{{artifact="{artifact}",job="ingest_{domain}"}}'
            totals["job_rows_written_total", labels] += n_rows

        for step in self.ingest_all_domains():
            league_season, domain = (step["league_id"], step["season"]), step["domain"]
            if step["outcome"] == "failed":
                failed_seasons.add(league_season)
            for artifact, pull in zip(artifacts_by_domain[domain], PULLS[domain]):
                outcome, response = self._pull_outcome(*league_season, domain, *pull)
                if outcome == "failed" or step["outcome"] == "not_run":
                    break
                if response:
                    record_rows_written(domain, artifact, response.n_rows())
            if (domain, step["outcome"]) == ("games", "success"):
                for game in self._games(*league_season):
                    if game["outcome"] == "loaded":
                        record_rows_written(domain, "games", game["box_rows"])
                        record_rows_written(domain, "play_by_play", game["event_rows"])
                    elif game["outcome"] == "failed":
                        totals[
                            "games_failed_total", f'{{reason="{game["reason"]}"}}'
                        ] += 1
        for league_season in self._seasons:
            outcome = "error" if league_season in failed_seasons else "success"
            totals["job_runs_total", f'{{job="all",outcome="{outcome}"}}'] += 1
        for (metric, labels), total in totals.items():
            yield dict(metric=metric, label_text=labels, total=float(total))

    def games_resume_after_stop(self):
        return (
            game
            for league_season in self._seasons
            for game in self._games(*league_season)
        )

    def _first_rows(self, pull, key_schema, value_schema):
        response = self._current.get(pull)
        rows = (
            response.table(key_schema | value_schema)
            if response and response.usable
            else []
        )
        rows_by_key = {
            tuple(row[name] for name in key_schema): row for row in reversed(rows)
        }
        return {key: row for key, row in rows_by_key.items() if None not in key}

    def loaded_player_dashboard(self):
        team_key = {"team_id": "bigint"}
        playing_time = {"gp": "int", "min_played": "double"}
        player_key = team_key | {"player_id": "bigint"}
        table_specs = [
            (PULLS["teams"][0], team_key, {"team_name": "string", "w_pct": "double"}),
            (
                PULLS["players"][0],
                player_key,
                playing_time | {"player_name": "string", "pts": "double"},
            ),
            (
                PULLS["players"][1],
                player_key,
                playing_time | {"avg_speed": "double", "dist_miles": "double"},
            ),
            (PULLS["lineups"][0], team_key | {"group_id": "string"}, playing_time),
        ]
        for league, season in self._seasons:
            teams, players, tracking, lineups = (
                self._first_rows((league, season, *pull), *schemas)
                for pull, *schemas in table_specs
            )
            minutes = defaultdict(list)
            for (team_id, group_id), lineup in lineups.items():
                members = {
                    int(p)
                    for p in group_id.split("-")
                    if re.fullmatch("[0-9]{1,18}", p)
                }
                for member in members if len(members) == 5 else ():
                    minutes[team_id, member].append(
                        (lineup["gp"] or 0) * (lineup["min_played"] or 0)
                    )
            for key, row in players.items():
                tracking_row = tracking.get(key, {})
                games = tracking_row.get("gp")
                miles = tracking_row.get("dist_miles")
                yield dict.fromkeys(self._types) | teams.get(key[:1], {}) | row | dict(
                    league_id=league,
                    season=season,
                    avg_speed=tracking_row.get("avg_speed"),
                    total_miles=None if None in (games, miles) else games * miles,
                    n_units=len(minutes[key]),
                    unit_minutes=float(sum(minutes[key])),
                )

    def adopted_marks(self):
        league_by_team = {
            row["team_id"]: row["league_id"]
            for row in read_table_rows(self._dir, "teams")
        }
        row_counts = Counter()
        for table in ("box_scores", "play_by_play"):
            game_ids = (row["game_id"] for row in read_table_rows(self._dir, table))
            row_counts.update(
                (table, pad_game_id(game_id)) for game_id in game_ids if game_id
            )
        table_by_endpoint = {
            FINDER: "team_games",
            "leaguedashplayerstats": "players",
            TRACKING: "player_tracking",
            "leaguedashlineups": "lineups",
            "leaguedashteamstats": "teams",
        }
        for endpoint, table in table_by_endpoint.items():
            for row in read_table_rows(self._dir, table):
                league = row.get("league_id", league_by_team.get(row["team_id"]))
                row_counts[league, endpoint, row.get("season")] += 1
        for league, domain, key in self._marks:
            endpoint, _, season = key.partition(":")
            n_rows = row_counts["box_scores", key]
            event_rows = row_counts["play_by_play", key]
            if domain != "games":
                count = (
                    row_counts[league, endpoint, season]
                    + row_counts[league, endpoint, None]
                )
                n_rows, event_rows = count if season else 0, 0
            yield dict(
                league_id=league,
                domain=domain,
                mark_key=key,
                n_rows=n_rows,
                event_rows=event_rows,
                kept=n_rows > 0,
            )

    def enumerate_game_ids(self):
        for league, season in self._seasons:
            listed_games = self._listed(league, season)
            for game_pos, (game_id, first_row) in enumerate(listed_games.items(), 1):
                yield dict(
                    league_id=league,
                    season=season,
                    game_id=game_id,
                    game_pos=game_pos,
                    first_row=first_row,
                    listed_games=len(listed_games),
                )

    def pending_games(self):
        pending_counts = Counter()
        for game in self.enumerate_game_ids():
            if (game["league_id"], "games", game["game_id"]) not in self._marks:
                pending_counts[game["league_id"], game["season"]] += 1
                yield game | {
                    "pending_pos": pending_counts[game["league_id"], game["season"]]
                }

    def payload_validation(self):
        return (
            vars(response)
            for response in self._responses
            if response.http_status == 200
        )

    def envelope_row_violations(self):
        for response in self._responses:
            for set_pos, entry in enumerate(response.sets):
                name, headers, rows = (
                    entry.get(key) for key in ("name", "headers", "rowSet")
                )
                if not isinstance(headers, list) or not isinstance(rows, list):
                    continue
                for row_pos, row in enumerate(rows):
                    width = None
                    nested_pos = None
                    violation = "not_a_list"
                    if isinstance(row, list):
                        width = len(row)
                        nested_pos = next(
                            (i for i, cell in enumerate(row) if is_nested(cell)), None
                        )
                        violation = "nested_cell" if nested_pos is not None else None
                        if width != len(headers):
                            violation = (
                                "too_short" if width < len(headers) else "too_long"
                            )
                    if violation:
                        yield response.row | dict(
                            set_pos=set_pos,
                            row_pos=row_pos,
                            violation=violation,
                            set_name=name if isinstance(name, str) else None,
                            expected_width=len(headers),
                            actual_width=width,
                            first_nested_pos=nested_pos,
                        )

    def result_set_catalog(self):
        for response in self._usable:
            name_counts = Counter()
            for set_pos, entry in enumerate(response.sets):
                name = entry["name"]
                for boundary in ("(.)([A-Z][a-z]+)", "([a-z0-9])([A-Z])"):
                    name = re.sub(
                        boundary, lambda match: "_".join(match.groups()), name
                    )
                name = name.lower().strip("_")
                name_counts[name] += 1
                yield response.row | dict(
                    set_pos=set_pos,
                    set_name=entry["name"],
                    is_primary=set_pos == 0,
                    table_name=(
                        name
                        if name_counts[name] == 1
                        else f"{name}_{name_counts[name]}"
                    ),
                    n_columns=len(entry["headers"]),
                    n_rows=len(entry["rowSet"]),
                )

    def flatten_result_sets(self):
        json_types = {str: "string", bool: "boolean", type(None): "null"}
        for response in self._current.values():
            for set_pos, entry in enumerate(response.sets if response.usable else ()):
                for row_pos, row in enumerate(entry["rowSet"]):
                    for col_pos, (header, cell) in enumerate(
                        zip(entry["headers"], row)
                    ):
                        cell_type = json_types.get(type(cell), "number")
                        yield dict(
                            payload_id=response.payload_id,
                            set_pos=set_pos,
                            row_pos=row_pos,
                            col_pos=col_pos,
                            set_name=entry["name"],
                            header=header,
                            cell_type=cell_type,
                            text_value={
                                "string": cell,
                                "boolean": str(cell).lower(),
                            }.get(cell_type),
                            number_value=float(cell) if cell_type == "number" else None,
                        )

    def payload_parameters(self):
        timestamps_by_param = defaultdict(list)
        for response in self._responses:
            parameters = response.fields.get("parameters")
            for name, value in (
                parameters.items() if isinstance(parameters, dict) else ()
            ):
                if not isinstance(value, (dict, list, float)):
                    text = json.dumps(value) if isinstance(value, int) else value or ""
                    timestamps_by_param[response.endpoint, name, text].append(
                        response.received_at
                    )
        for (endpoint, name, text), timestamps in timestamps_by_param.items():
            yield dict(
                endpoint=endpoint,
                param_name=name,
                param_value=text,
                responses=len(timestamps),
                first_seen=min(timestamps),
                last_seen=max(timestamps),
                is_set=text not in ("", "0"),
            )

    def schema_drift(self):
        responses = sorted(self._usable, key=lambda response: response.payload_id)
        groups = group_by(
            responses, lambda r: (r.endpoint, r.endpoint == TRACKING and r.subject)
        )
        for group in groups.values():
            header_lists = [tuple(response.sets[0]["headers"]) for response in group]
            baseline = Counter(header_lists).most_common(1)[0][0]
            for response, headers in zip(group, header_lists):
                drift = "reordered" if set(headers) == set(baseline) else "changed"
                if [h.lower() for h in headers] == [h.lower() for h in baseline]:
                    drift = "case_only"
                if headers != baseline:
                    yield response.row | dict(
                        drift=drift,
                        added=",".join(sorted(set(headers) - set(baseline))),
                        removed=",".join(sorted(set(baseline) - set(headers))),
                    )

    def _box_versions(self):
        box_responses = (
            response for response in self._usable if response.endpoint == BOX
        )
        return group_by(box_responses, lambda response: response.pull).values()

    def box_stat_corrections(self):
        schema = {"player_id": "bigint", "pts": "int", "reb": "int", "ast": "int"}
        for versions in self._box_versions():
            for previous, current in pairwise(versions):
                old_rows, new_rows = (
                    {row["player_id"]: row for row in reversed(response.table(schema))}
                    for response in (previous, current)
                )
                for player_id in (old_rows.keys() | new_rows.keys()) - {None}:
                    if old_rows.get(player_id) != new_rows.get(player_id):
                        change = "changed" if player_id in new_rows else "removed"
                        yield dict(
                            payload_id=current.payload_id,
                            player_id=player_id,
                            game_id=current.subject,
                            previous_payload_id=previous.payload_id,
                            change=change if player_id in old_rows else "added",
                            **{
                                f"old_{stat}": old_rows.get(player_id, {}).get(stat)
                                for stat in schema
                            },
                            **{
                                f"new_{stat}": new_rows.get(player_id, {}).get(stat)
                                for stat in schema
                            },
                        )

    def box_traditional_advanced_merge(self):
        schema = dict.fromkeys(("off_rating", "def_rating", "pie"), "double")
        schema |= {"player_id": "bigint", "team_id": "bigint"}
        advanced = {
            (response.subject, row["player_id"]): row | {"season": response.season}
            for response in self._usable
            if response.endpoint == ADVANCED
            and self._current[response.pull] is response
            for row in reversed(response.table(schema))
            if row["player_id"] is not None
        }
        traditional = {
            (r["game_id"], r["player_id"]): r
            for r in read_table_rows(self._dir, "box_scores")
        }
        for key in advanced.keys() | traditional.keys():
            source = (
                "advanced"
                if key not in traditional
                else "both" if key in advanced else "traditional"
            )
            row = (
                dict.fromkeys(self._types)
                | advanced.get(key, {})
                | traditional.get(key, {})
            )
            yield row | {"game_id": key[0], "found_in": source}

    def stream_ingest_box_scores(self):
        for *_, latest in self._box_versions():
            for row_pos, row in enumerate(latest.table(self._types)):
                yield row | latest.row | {"game_id": latest.subject, "row_pos": row_pos}

    def stream_game_completion(self):
        states = (
            "complete",
            "waiting_for_box",
            "waiting_for_events",
            "waiting_for_both",
        )
        responses = (r for r in self._responses if r.endpoint in (BOX, EVENTS))
        for game_responses in group_by(
            responses, lambda r: (r.league_id, r.season, r.subject)
        ).values():
            box_at, events_at = (
                min(
                    (
                        r.received_at
                        for r in game_responses
                        if r.usable and r.endpoint == e
                    ),
                    default=None,
                )
                for e in (BOX, EVENTS)
            )
            yield game_responses[0].row | dict(
                game_id=game_responses[0].subject,
                box_at=box_at,
                events_at=events_at,
                completed_at=box_at and events_at and max(box_at, events_at),
                state=states[(box_at is None) + 2 * (events_at is None)],
                unusable_responses=sum(
                    not response.usable for response in game_responses
                ),
            )

    def manifest_import(self):
        for file in self._files:
            for domain, key, value in self._marks_in(file):
                yield file | dict(
                    domain=domain,
                    mark_key=key,
                    completed_at=parse_utc_time(value),
                    is_current=file is self._newest[file["league_id"]],
                )

    def manifest_upsert(self):
        log_times = {}
        for completed_at, _, league, _, domain_and_key in sorted(
            self._messages("marked completed domain=([^ ]+) key=([^ ]+)")
        ):
            log_times[league, *domain_and_key] = completed_at
        for key in self._marks.keys() | log_times.keys():
            completed_at = parse_utc_time(self._marks.get(key))
            change = "kept"
            if key in log_times and (
                completed_at is None or completed_at < log_times[key]
            ):
                completed_at = log_times[key]
                change = "refreshed" if key in self._marks else "inserted"
            row = dict(zip(("league_id", "domain", "mark_key"), key))
            yield row | dict(
                completed_at=completed_at and completed_at.isoformat(), change=change
            )

    def manifest_reset(self):
        for (league, domain, key), value in self._marks.items():
            if domain not in ("players", "referees"):
                text = value if isinstance(value, str) else None
                yield dict(
                    league_id=league, domain=domain, mark_key=key, completed_text=text
                )

    def readiness_report(self):
        def count_domains(file):
            document = {} if file["body"] is None else parse_json(file["body"])
            return len(document) if isinstance(document, dict) else None

        for file in self._files:
            latest_file = self._newest[file["league_id"]]
            yield file | dict(
                checkpoint_status="fail" if count_domains(file) is None else "ok",
                domains_tracked=count_domains(file),
                is_current=file is latest_file,
                league_status=(
                    "not_ready" if count_domains(latest_file) is None else "ready"
                ),
            )

    def unrecovered_failed_games(self):
        failures = sorted(self._messages("game ([^ ]+) failed: (.*)"))
        for (league, game_id), game_failures in group_by(
            failures, lambda f: (f[2], f[4][0])
        ).items():
            timestamps, _, _, run_ids, match_groups = zip(*game_failures)
            if (league, "games", game_id) not in self._marks:
                yield dict(
                    league_id=league,
                    game_id=game_id,
                    failures=len(game_failures),
                    runs=len(set(run_ids) - {"-"}),
                    first_failed_at=timestamps[0],
                    last_failed_at=timestamps[-1],
                    last_cause=match_groups[-1][1],
                )
