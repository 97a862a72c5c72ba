"""Golden cases for the flight mirror, contract, fact and reports.

Every flight, airport and carrier below is made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.operators import contract as K
from stratum.operators import flights as FL
from stratum.operators import modeling as M
from stratum.operators import reports as R

BRONZE = (
    "icao_empresa string, numero_voo string, codigo_di string, codigo_tipo_linha string, icao_origem string, "
    "icao_destino string, partida_prevista string, partida_real string, chegada_prevista string, chegada_real string, "
    "situacao_voo string, codigo_justificativa string, _arquivo_origem string, _ingerido_em timestamp"
)
LOADED = dt.datetime(2025, 2, 8, 9, 15)
CLOCK = dt.datetime(2025, 3, 1)


def flight(num, **kw):
    base = dict(
        icao_empresa="AAA", numero_voo=num, codigo_di="0", codigo_tipo_linha="N", icao_origem="SBGR", icao_destino="SBRJ",
        partida_prevista="2025-01-10 10:00:00", partida_real="2025-01-10 10:00:00",
        chegada_prevista="2025-01-10 12:00:00", chegada_real="2025-01-10 12:00:00",
        situacao_voo="REALIZADO", codigo_justificativa="N/A", _arquivo_origem="voos_2025_01.csv", _ingerido_em=LOADED,
    )
    base.update(kw)
    return tuple(base[k] for k in [c.split()[0] for c in BRONZE.split(", ")])


CASES = [
    flight("0001", partida_real="2025-01-10 10:15:59"),
    flight("0002", partida_real="2025-01-10 10:16:00", chegada_real="2025-01-10 12:06:00"),
    flight("0003", partida_real="2025-01-10 09:58:30"),
    flight("0004", partida_real="2025-01-10 10:05:00.123456789"),
    flight("0005", partida_real="null", chegada_real="null", situacao_voo="CANCELADO", codigo_justificativa="XS"),
    flight("0006", partida_prevista="null", chegada_prevista="null"),
    flight("0007", partida_real="2025-01-10 08:00:00", chegada_real="2025-01-10 10:00:00"),
    flight("0008", partida_real="2025-01-11 10:00:00", chegada_real="2025-01-11 12:00:00"),
    flight("0009", partida_real="2025-01-10 10:05:00", chegada_real="2025-01-11 12:01:00"),
    flight("0010", partida_real="2025-01-10 10:30:00", chegada_real="2025-01-10 10:30:00"),
    flight("0011", situacao_voo=None),
    flight("0012", icao_origem="LPPT"),
    flight("0013", icao_origem="SBZZ"),
    flight("0014", icao_empresa="ZZZ", codigo_di="1", codigo_tipo_linha="X"),
    flight("0015", codigo_justificativa="AA"),
    flight("0015", codigo_justificativa="BB", _arquivo_origem="voos_2025_02.csv", _ingerido_em=LOADED + dt.timedelta(days=30)),
    flight("0016", icao_empresa="DUP"),
    flight("0017", icao_empresa="CCC", partida_real="null", chegada_real="null", situacao_voo="CANCELADO"),
]


@pytest.fixture(scope="module")
def model(spark):
    bronze = spark.createDataFrame(CASES, BRONZE)
    airports = spark.createDataFrame(
        [("SBGR", "Guarulhos", "Guarulhos", "Sao Paulo"), ("SBRJ", "Santos Dumont", "Rio de Janeiro", "Rio de Janeiro"),
         ("SBRJ", "Zz Second Name", "X", "Y"), ("", "Blank", "B", "B")],
        "icao string, nome string, municipio string, uf string",
    )
    carriers_n = spark.createDataFrame(
        [("AAA", "A1", "ALFA LINHAS", "REGULAR", "SP", "SP", "ATIVA", "n.csv", LOADED),
         ("DUP", "D1", "DUP ANTIGA", "REGULAR", "SP", "SP", "INATIVA", "n.csv", LOADED),
         ("DUP", "D2", "DUP NOVA", "REGULAR", "SP", "SP", "ATIVA", "n.csv", LOADED),
         ("CCC", "C1", "CHARLIE", "REGULAR", "SP", "SP", "ATIVA", "n.csv", LOADED)],
        "icao string, sigla_iata string, razao_social string, servico string, cidade string, uf string, situacao string, _arquivo_origem string, _ingerido_em timestamp",
    )
    carriers_f = carriers_n.limit(0)
    carriers = FL.unify_carriers(carriers_n, carriers_f)
    codes = spark.createDataFrame(
        [("codigo_di", "0", "Regular"), ("codigo_tipo_linha", "N", "Domestica mista")], "dominio string, codigo string, descricao string"
    )
    silver = FL.silver_flights(bronze, F.lit(CLOCK))
    flagged = K.flag_references(silver, airports, carriers)
    fact = M.flight_fact(silver, carriers, codes, F.lit(CLOCK))
    wide = M.wide_table(fact, airports)
    return {
        "silver": {r["numero_voo"]: r for r in silver.collect()},
        "silver_rows": silver.count(),
        "quarantine": {r["numero_voo"]: r["motivos_quarentena"] for r in K.quarantine(flagged, F.lit(CLOCK)).collect()},
        "fact": {r["numero_voo"]: r for r in fact.collect()},
        "fact_rows": fact.count(),
        "wide": {r["numero_voo"]: r for r in wide.collect()},
        "wide_df": wide,
        "audit": {r["regra"]: (r["aprovadas"], r["reprovadas"]) for r in K.audit(flagged).collect()},
    }


def test_delay_minutes_truncate_toward_zero(model):
    s = model["silver"]
    assert s["0001"]["atraso_partida_min"] == 15 and model["fact"]["0001"]["partida_pontual"] is True
    assert (s["0002"]["atraso_partida_min"], s["0002"]["atraso_chegada_min"], s["0002"]["minutos_recuperados"]) == (16, 6, 10)
    assert model["fact"]["0002"]["partida_pontual"] is False and model["fact"]["0002"]["chegada_pontual"] is True
    assert s["0003"]["atraso_partida_min"] == -1
    assert s["0004"]["partida_real"] == dt.datetime(2025, 1, 10, 10, 5, 0, 123456)
    assert s["0001"]["partida_prevista_hora"] == "10:00" and s["0001"]["partida_prevista_data"] == dt.date(2025, 1, 10)


def test_cancelled_flight_is_unmeasured_but_counted(model):
    f = model["fact"]["0005"]
    assert f["atraso_partida_min"] is None and f["partida_pontual"] is None and f["chegada_pontual"] is None
    assert f["voo_cancelado"] is True and "0005" not in model["quarantine"]


def test_missing_schedule_fails_rule_one_only(model):
    assert model["quarantine"]["0006"] == "horarios_previstos_presentes"
    f = model["fact"]["0006"]
    assert f["hora_partida_prevista"] is None and f["mes_referencia"] is None and f["dia_semana"] is None


def test_plausibility_bounds(model):
    assert "0007" not in model["quarantine"] and "0008" not in model["quarantine"]
    assert model["quarantine"]["0009"] == "atraso_chegada_plausivel"
    f = model["fact"]["0009"]
    assert f["atraso_fora_de_faixa"] is True
    assert (f["atraso_partida_min"], f["atraso_chegada_min"], f["minutos_recuperados"]) == (None, None, None)
    assert model["fact"]["0001"]["atraso_fora_de_faixa"] is False
    assert model["fact"]["0005"]["atraso_fora_de_faixa"] is False


def test_rule_four_and_null_status(model):
    assert model["quarantine"]["0010"] == "chegada_real_depois_da_partida_real"
    assert model["quarantine"]["0011"] == "situacao_voo_conhecida"


def test_unregistered_airports(model):
    assert model["quarantine"]["0012"] == "aeroporto_origem_no_cadastro_anac"
    w = model["wide"]["0012"]
    assert w["nome_aeroporto_origem"] == "AEROPORTO FORA DO CADASTRO ANAC (LPPT)"
    assert w["pais_origem"] == "Exterior" and w["rota_municipios"] == "LPPT - Rio de Janeiro"
    assert model["wide"]["0013"]["pais_origem"] == "Brasil"
    # The registry row with the smallest name wins for a code listed twice.
    assert model["wide"]["0001"]["nome_aeroporto_destino"] == "Santos Dumont"


def test_unknown_carrier_and_codes(model):
    assert model["quarantine"]["0014"] == "empresa_no_cadastro_anac"
    f = model["fact"]["0014"]
    assert f["nome_companhia"] == "COMPANHIA NAO CADASTRADA (ZZZ)"
    assert f["descricao_di"] == "Codigo nao catalogado (1)" and f["descricao_tipo_linha"] == "Codigo nao catalogado (X)"
    assert f["escopo_voo"] == "Nao classificado"


def test_repeats_differing_only_in_reason_are_one_fact_row(model):
    assert model["silver_rows"] == len(CASES)
    assert model["fact_rows"] == len(CASES) - 1
    assert model["fact_rows"] == model["wide_df"].count()


def test_active_carrier_name_wins(model):
    assert model["fact"]["0016"]["nome_companhia"] == "DUP NOVA"


def test_audit_counts_every_row(model):
    for passed, failed in model["audit"].values():
        assert passed + failed == len(CASES)
    assert model["audit"]["situacao_voo_conhecida"] == (len(CASES) - 1, 1)


def test_all_cancelled_group_has_no_late_share(model):
    card = {r["nome_companhia"]: r for r in R.carrier_scorecard(model["wide_df"], min_n=1).collect()}
    charlie = card["CHARLIE"]
    assert charlie["pct_cancelados"] == 100.0 and charlie["pct_pontuais"] is None
    scope = {r["escopo_voo"]: r for r in R.delay_by_scope(model["wide_df"]).collect()}
    assert sum(r["voos"] for r in scope.values()) == model["fact_rows"]
