r"""Reference SQL (DuckDB dialect) for the resource-log jobs; line order
comes from window functions over ``line_no`` and quartiles from
``quantile_cont``."""

_DEC = r"[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

_NET = rf"""
nt AS (SELECT run, line_no, regexp_extract_all(line, '\S+') AS tk FROM monitor_lines WHERE tool = 'ifstat'),
nk AS (
  SELECT run, line_no, tk[1] AS time, CAST(tk[2] AS DOUBLE) AS kb_in, CAST(tk[3] AS DOUBLE) AS kb_out FROM nt
  WHERE len(tk) = 3 AND regexp_full_match(tk[1], '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND regexp_full_match(tk[2], '{_DEC}') AND regexp_full_match(tk[3], '{_DEC}')),
net AS (SELECT run, row_number() OVER (PARTITION BY run ORDER BY line_no) AS sample_no, time, kb_in, kb_out FROM nk)"""


def _before(word: str, col: str) -> str:
    return rf"TRY_CAST(nullif(regexp_extract({col}, '([0-9]+(?:\.[0-9]+)?)\s*{word}\b', 1), '') AS DOUBLE)"


_TOP = rf"""
tt AS (
  SELECT run, line_no, line,
         sum(CASE WHEN starts_with(line, 'top -') THEN 1 ELSE 0 END)
           OVER (PARTITION BY run ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn
  FROM monitor_lines WHERE tool = 'top'),
tg AS (
  SELECT run, sn,
         arg_min(line, line_no) FILTER (WHERE starts_with(line, 'top -')) AS h,
         arg_min(line, line_no) FILTER (WHERE starts_with(line, '%Cpu(s):')) AS cpu,
         arg_min(line, line_no) FILTER (WHERE starts_with(line, 'MiB Mem')) AS mem
  FROM tt WHERE sn > 0 GROUP BY run, sn),
top AS (
  SELECT run, sn AS sample_no, nullif(regexp_extract(h, '^top -\s+([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})', 1), '') AS time,
         {_before('us', 'cpu')} AS user_cpu, 100.0 - {_before('id', 'cpu')} AS busy_cpu,
         {_before('free', 'mem')} AS free_mib, {_before('used', 'mem')} AS used_mib
  FROM tg)"""

_DISK = r"""
it AS (SELECT run, line_no, line, regexp_extract_all(line, '\S+') AS tk FROM monitor_lines WHERE tool = 'iostat'),
ih AS (
  SELECT *, CASE WHEN starts_with(line, 'Device') THEN line END AS hl,
         coalesce(regexp_matches(tk[1], '^(sd|vd|nvme)'), false) AS dev
  FROM it),
isq AS (
  SELECT *, last_value(hl IGNORE NULLS) OVER w AS hdr, sum(CASE WHEN dev THEN 1 ELSE 0 END) OVER w AS sn
  FROM ih WINDOW w AS (PARTITION BY run ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
disk AS (
  SELECT run, sn AS sample_no, tk[1] AS device,
         TRY_CAST(tk[list_position(regexp_extract_all(hdr, '\S+'), 'rkB/s')] AS DOUBLE) AS read_kbs,
         TRY_CAST(tk[list_position(regexp_extract_all(hdr, '\S+'), 'wkB/s')] AS DOUBLE) AS write_kbs,
         TRY_CAST(tk[-1] AS DOUBLE) AS util
  FROM isq WHERE dev)"""

NETWORK_SAMPLES = "WITH " + _NET + " SELECT * FROM net"

CPU_MEMORY_SAMPLES = "WITH " + _TOP + " SELECT * FROM top"

DISK_SAMPLES = "WITH " + _DISK + " SELECT * FROM disk"

TRAILING_VALUE_SERIES = rf"""
SELECT run, line_no, CAST(regexp_extract_all(line, '\S+')[-1] AS DOUBLE) AS value FROM monitor_lines
WHERE tool = 'iostat' AND coalesce(regexp_full_match(regexp_extract_all(line, '\S+')[-1], '{_DEC}'), false)"""

DESCRIBE_NETWORK_SAMPLES = "WITH " + _NET + """,
lg AS (SELECT run, 'kb_in' AS metric, kb_in AS value FROM net UNION ALL SELECT run, 'kb_out', kb_out FROM net)
SELECT run, metric, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM lg GROUP BY run, metric"""

DESCRIBE_CPU_MEMORY_SAMPLES = "WITH " + _TOP + """,
lg AS (SELECT run, 'busy_cpu' AS metric, busy_cpu AS value FROM top
       UNION ALL SELECT run, 'used_mib', used_mib FROM top)
SELECT run, metric, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM lg WHERE value IS NOT NULL GROUP BY run, metric"""

COMPARE_RUNS = "WITH " + _TOP + "," + _NET + "," + _DISK + """
SELECT 'user_cpu' AS metric, avg(user_cpu) FILTER (WHERE run = 'r00000_mail_net_before') AS before_value,
       avg(user_cpu) FILTER (WHERE run = 'r00001_mail_net_after') AS after_value FROM top
UNION ALL SELECT 'used_mib', avg(used_mib) FILTER (WHERE run = 'r00000_mail_net_before'),
       avg(used_mib) FILTER (WHERE run = 'r00001_mail_net_after') FROM top
UNION ALL SELECT 'read_kbs', avg(read_kbs) FILTER (WHERE run = 'r00000_mail_net_before'),
       avg(read_kbs) FILTER (WHERE run = 'r00001_mail_net_after') FROM disk
UNION ALL SELECT 'kb_in', avg(kb_in) FILTER (WHERE run = 'r00000_mail_net_before'),
       avg(kb_in) FILTER (WHERE run = 'r00001_mail_net_after') FROM net"""

DISK_SUMMARY = "WITH " + _DISK + """
SELECT run, avg(read_kbs) AS avg_read_kbs, avg(write_kbs) AS avg_write_kbs, avg(util) AS avg_util, max(util) AS max_util
FROM disk GROUP BY run"""

NETWORK_SUMMARY = "WITH " + _NET + """
SELECT run, round_even(avg(kb_in), 2) AS avg_in, round_even(max(kb_in), 2) AS max_in,
       round_even(avg(kb_out), 2) AS avg_out, round_even(max(kb_out), 2) AS max_out
FROM net GROUP BY run"""

CPU_MEMORY_SUMMARY = "WITH " + _TOP + """
SELECT run, round_even(avg(busy_cpu), 2) AS avg_busy_cpu, round_even(max(busy_cpu), 2) AS max_busy_cpu,
       round_even(avg(used_mib), 2) AS avg_used_mib, round_even(max(used_mib), 2) AS max_used_mib
FROM top GROUP BY run"""

ALIGN_RUNS = "WITH " + _TOP + """
SELECT sample_no, max(busy_cpu) FILTER (WHERE run = 'r00000_mail_net_before') AS before_value,
       max(busy_cpu) FILTER (WHERE run = 'r00001_mail_net_after') AS after_value
FROM top WHERE run IN ('r00000_mail_net_before', 'r00001_mail_net_after') GROUP BY sample_no"""

RUN_RESOURCE_REPORT_JOB = "WITH " + _TOP + "," + _NET + "," + _DISK + """,
c AS (SELECT run, avg(busy_cpu) a1, max(busy_cpu) a2, avg(used_mib) a3, max(used_mib) a4 FROM top GROUP BY run),
d AS (SELECT run, avg(read_kbs) d1, max(util) d2 FROM disk GROUP BY run),
n AS (SELECT run, avg(kb_in) n1, max(kb_in) n2 FROM net GROUP BY run)
SELECT coalesce(c.run, d.run, n.run) AS run, a1 AS avg_busy_cpu, a2 AS max_busy_cpu, a3 AS avg_used_mib,
       a4 AS max_used_mib, d1 AS avg_read_kbs, d2 AS max_util, n1 AS avg_kb_in, n2 AS max_kb_in
FROM c FULL JOIN d ON d.run = c.run FULL JOIN n ON n.run = coalesce(c.run, d.run)"""


PROCESS_USAGE = rf"""
WITH t AS (
  SELECT run, line_no, line, regexp_extract_all(line, '\S+') AS tk FROM monitor_lines WHERE tool = 'top'),
e AS (
  SELECT *, coalesce(tk[1] = 'PID', false) AS is_header,
         last_value(CASE WHEN tk[1] = 'PID' THEN line WHEN len(tk) = 0 OR starts_with(line, 'top -') THEN '' END IGNORE NULLS)
           OVER (PARTITION BY run ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS header
  FROM t),
p AS (
  SELECT *, regexp_extract_all(header, '\S+') AS names FROM e WHERE NOT is_header AND header <> ''),
v AS (
  SELECT run, tk[list_position(names, 'PID')] AS pid, array_to_string(tk[list_position(names, 'COMMAND'):], ' ') AS command,
         tk[list_position(names, '%CPU')] AS cpu, tk[list_position(names, '%MEM')] AS memory
  FROM p WHERE len(tk) >= len(names)),
n AS (
  SELECT run, pid, command, CASE WHEN regexp_full_match(cpu, '{_DEC}') THEN cpu::DOUBLE END AS cpu,
         CASE WHEN regexp_full_match(memory, '{_DEC}') THEN memory::DOUBLE END AS memory FROM v)
SELECT run, pid, command, count(*) AS samples, avg(cpu) AS avg_cpu, max(cpu) AS max_cpu, avg(memory) AS avg_memory,
       max(memory) AS max_memory
FROM n GROUP BY run, pid, command"""
