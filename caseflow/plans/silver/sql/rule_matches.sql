-- Every distinct movement with the list of standard rules that match it, in order of priority.
SELECT * EXCLUDE (name, details),
       list_filter([
           {'id': 'R12', 'category': 'homologacao_plano', 'hit': classe_codigo_mov IN (128, 129) AND (
               name LIKE '%homolog%plano%' OR name LIKE '%plano%homologado%'
               OR details LIKE '%homolog%plano%' OR details LIKE '%plano%homologado%')},
           {'id': 'R11', 'category': 'decretao_falencia', 'hit': movimento_codigo = 202},
           {'id': 'R13', 'category': 'extincao', 'hit': movimento_codigo IN (22, 456)},
           {'id': 'R14', 'category': 'encerramento', 'hit': regexp_matches(name, 'encerra|arquivamento')},
           {'id': 'R9', 'category': 'processamento_rj', 'hit': classe_codigo_mov = 129 AND name LIKE '%processamento%'},
           {'id': 'R10', 'category': 'deferimento_estrito', 'hit': movimento_codigo = 12444},
           {'id': 'R15', 'category': 'tutela_urgencia', 'hit': regexp_matches(name, 'tutela|liminar')},
           {'id': 'R16', 'category': 'tutela_deferida', 'hit': name LIKE '%conced%' OR details LIKE '%concedida%'},
           {'id': 'R17', 'category': 'tutela_indeferida', 'hit': regexp_matches(name, 'indefere|não conced')}
       ], lambda rule: rule.hit) AS matches
FROM (SELECT *, lower(movimento_nome) AS name, lower(complementos_txt) AS details FROM movement_fact)
