SELECT numero_processo, classe_codigo_mov::BIGINT AS classe_codigo_mov, categoria_evento, regra_aplicada,
       data_movimento, movimento_codigo::BIGINT AS movimento_codigo, movimento_nome, complementos_txt
FROM classify_movements
WHERE categoria_evento IS NOT NULL AND precisao_suficiente
